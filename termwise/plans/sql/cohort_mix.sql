SELECT dimension, admit_year, category, count(*) AS n_admissions,
       round_even(
           count(*) / sum(count(*)) OVER (PARTITION BY dimension, admit_year) * 100 * 10, 0
       ) / 10 AS share_pct
FROM admissions UNPIVOT (category FOR dimension IN (admit_method, subject_group))
WHERE admit_year IS NOT NULL
GROUP BY dimension, admit_year, category
