SELECT failed_last_term, aggressive_recovery, (load_factor > 1)::INTEGER AS overloaded,
       count(*) AS n_records,
       count(DISTINCT student_id) AS n_students,
       sum(completed) / sum(registered) * 100 AS completion_pct,
       count(*) FILTER (2 * completed < registered) / count(*) * 100 AS high_risk_pct,
       avg(gpa) AS mean_gpa
FROM ${feature_table}
WHERE first_term_flag = 0
GROUP BY ALL
