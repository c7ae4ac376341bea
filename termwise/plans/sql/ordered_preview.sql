WITH numbered AS (
    SELECT record_id, admission_id, student_id, term_order, registered, completed,
           row_number() OVER (ORDER BY student_id NULLS LAST, term_order, record_id, admission_id)
               AS place,
           count(*) OVER () AS n
    FROM ${clean_records}
)
SELECT 'head' AS side, place::INTEGER AS list_order, * EXCLUDE (place, n)
FROM numbered
WHERE place <= 10
UNION ALL
SELECT 'tail', (place - greatest(n - 10, 0))::INTEGER, * EXCLUDE (place, n)
FROM numbered
WHERE place > n - 10
