SELECT record_id, admission_id, student_id,
       completed / registered * 100 AS completion_pct,
       completed / (registered + 1e-2) AS completion_fraction,
       CASE
           WHEN gpa > 3.5 THEN 'excellent'
           WHEN gpa > 3 THEN 'good'
           WHEN gpa > 2.5 THEN 'fair'
           WHEN gpa > 2 THEN 'average'
           WHEN gpa > 0 THEN 'weak'
       END AS gpa_band,
       CASE
           WHEN gpa > 3 THEN '3-4'
           WHEN gpa > 2.5 THEN '2.5-3'
           WHEN gpa > 2 THEN '2-2.5'
           WHEN gpa > 0 THEN '0-2'
       END AS gpa_group,
       CASE
           WHEN completion_pct > 90 THEN 'stable'
           WHEN completion_pct > 75 THEN 'low'
           WHEN completion_pct > 50 THEN 'medium'
           WHEN completion_pct > 0 THEN 'high'
       END AS risk_band,
       CASE
           WHEN completion_pct >= 75 THEN 'stable'
           WHEN completion_pct >= 50 THEN 'medium'
           ELSE 'high'
       END AS risk_status
FROM ${clean_records}
