WITH measures AS (
    SELECT unnest(['gpa', 'cpa', 'registered', 'completed', 'entry_score', 'cutoff_score']) AS name
),
cells AS ${complete_cells},
pairs AS (
    SELECT a.name AS column_x, b.name AS column_y, a.value AS x, b.value AS y
    FROM cells AS a JOIN cells AS b USING (record_id, admission_id)
)
SELECT column_x, column_y, count(x) AS n_rows, avg(x) AS mean_x,
       covar_samp(x, y) AS covariance, ${pearson} AS correlation
FROM (SELECT a.name AS column_x, b.name AS column_y FROM measures AS a, measures AS b)
LEFT JOIN pairs USING (column_x, column_y)
GROUP BY column_x, column_y
