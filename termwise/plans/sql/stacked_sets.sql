-- Training and validation records and the scoring rows, with all their columns.
SELECT if(term_order = 20232, 'VALID', 'TRAIN') AS set_type, * RENAME (record_id AS row_id)
FROM ${clean_records}
WHERE term_order <= 20232
UNION ALL BY NAME
SELECT 'TEST' AS set_type, * RENAME (registration_id AS row_id)
FROM ${clean_scoring_rows}
