SELECT count(*) AS n_records,
       count(DISTINCT student_id) AS n_students,
       avg(registered) AS mean_registered,
       avg(completed) AS mean_completed,
       sum(completed) / sum(registered) * 100 AS completion_pct,
       completion_pct - 80 AS gap_to_target
FROM ${clean_records}
