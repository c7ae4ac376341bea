SELECT coalesce(admit_method, 'nan') AS admit_method,
       count(*) AS n_records,
       round_even(avg(registered::DOUBLE) * 100, 0) / 100 AS mean_registered,
       round_even(avg(completed::DOUBLE) * 100, 0) / 100 AS mean_completed,
       round_even(avg(gpa) * 100, 0) / 100 AS mean_gpa,
       round_even(avg(cpa) * 100, 0) / 100 AS mean_cpa,
       round_even(mean_completed / mean_registered * 100 * 10, 0) / 10 AS completion_pct
FROM ${clean_records}
GROUP BY 1
