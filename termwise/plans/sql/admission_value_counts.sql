SELECT column_name, category, count(*) AS n_admissions,
       row_number() OVER (
           PARTITION BY column_name
           ORDER BY if(column_name = 'admit_year', try_cast(category AS BIGINT), -count(*)),
                    category
       )::INTEGER AS list_order
FROM (SELECT admit_method, subject_group, admit_year::VARCHAR AS admit_year FROM admissions)
UNPIVOT (category FOR column_name IN (admit_method, subject_group, admit_year))
GROUP BY column_name, category
