WITH panel AS (
    SELECT 'TRAIN' AS set_type, * RENAME (record_id AS row_id) FROM ${clean_records}
)
SELECT * EXCLUDE (set_type) RENAME (row_id AS record_id) FROM ${panel_features}
