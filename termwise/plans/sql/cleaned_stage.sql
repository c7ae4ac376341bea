SELECT 'TRAIN' AS set_type, * EXCLUDE (admission_gap) RENAME (record_id AS row_id)
FROM ${repaired_records}
UNION ALL BY NAME
SELECT 'TEST' AS set_type, * EXCLUDE (admission_gap) RENAME (registration_id AS row_id)
FROM ${shaped_registrations}
