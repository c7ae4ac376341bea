SELECT subject_group,
       count(DISTINCT admit_year) AS n_years,
       count(*) / n_years AS mean_yearly_count,
       row_number() OVER (ORDER BY mean_yearly_count DESC, subject_group)::INTEGER AS group_rank
FROM admissions
WHERE admit_year IS NOT NULL AND subject_group IS NOT NULL
GROUP BY subject_group
