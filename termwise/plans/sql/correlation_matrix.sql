WITH measures AS (SELECT unnest(['gpa', 'cpa', 'registered', 'completed']) AS name),
cells AS (
    SELECT record_id, name, value
    FROM ${record_numbers} UNPIVOT (value FOR name IN (gpa, cpa, registered, completed))
),
pairs AS (
    SELECT a.name AS column_x, b.name AS column_y, a.value AS x, b.value AS y
    FROM cells AS a JOIN cells AS b USING (record_id)
)
SELECT column_x, column_y, count(x) AS n_rows, ${pearson} AS correlation
FROM (SELECT a.name AS column_x, b.name AS column_y FROM measures AS a, measures AS b)
LEFT JOIN pairs USING (column_x, column_y)
GROUP BY column_x, column_y
