WITH cells AS (
    SELECT 'academic_records' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM academic_records)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'admissions', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM admissions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
declared AS (
    SELECT 'academic_records' AS table_name, * FROM (DESCRIBE academic_records)
    UNION ALL
    SELECT 'admissions', * FROM (DESCRIBE admissions)
)
SELECT table_name, column_name,
       CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' ELSE 'string' END
           AS data_type,
       count(cells.table_name) AS n_rows,
       count(*) FILTER (cell NOT IN ('', 'NaN')) AS n_filled,
       n_rows - n_filled AS n_missing,
       round_even(n_missing / nullif(n_rows, 0) * 100 * 100, 0) / 100 AS missing_pct
FROM declared
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, column_type
