WITH sizes AS (
    SELECT admit_year, count(DISTINCT student_id) AS cohort_size FROM admissions GROUP BY admit_year
)
SELECT admit_year, terms_since_admission,
       count(*) AS n_records,
       count(DISTINCT student_id) AS n_students,
       cohort_size,
       n_students / cohort_size * 100 AS enrolled_pct,
       sum(completed) / sum(registered) * 100 AS completion_pct,
       avg(gpa) AS mean_gpa
FROM ${clean_records}
JOIN ${terms_since_admission} USING (record_id, admission_id, student_id, admit_year)
JOIN sizes USING (admit_year)
WHERE terms_since_admission > 0
GROUP BY admit_year, terms_since_admission, cohort_size
