WITH statuses AS (SELECT unnest(['high', 'medium', 'stable']) AS status),
moves AS (
    SELECT record_id, risk_status AS to_status,
           lag(risk_status) OVER (
               PARTITION BY student_id ORDER BY term_order, record_id, admission_id
           ) AS from_status
    FROM ${banded_records}
)
SELECT from_status, to_status, count(record_id) AS n_moves,
       n_moves / nullif(sum(n_moves) OVER (PARTITION BY from_status), 0) * 100 AS share_pct
FROM (SELECT a.status AS from_status, b.status AS to_status FROM statuses AS a, statuses AS b)
LEFT JOIN moves USING (from_status, to_status)
GROUP BY from_status, to_status
