SELECT term, ${term_order} AS term_order, count(*) AS n_records,
       avg(gpa) AS mean_gpa, avg(cpa) AS mean_cpa,
       avg(registered) AS mean_registered, avg(completed) AS mean_completed,
       avg(completed / nullif(registered, 0) * 100) AS mean_completion_pct
FROM ${record_numbers}
WHERE term IS NOT NULL
GROUP BY term, term_order
