-- The cleaned records together with their bands.
SELECT panel.*, bands.* EXCLUDE (record_id, admission_id, student_id)
FROM ${clean_records} AS panel
JOIN ${completion_bands} AS bands
    ON panel.record_id = bands.record_id
    AND panel.admission_id IS NOT DISTINCT FROM bands.admission_id
