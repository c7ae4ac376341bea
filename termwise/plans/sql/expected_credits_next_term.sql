WITH panel AS ${stacked_sets}
SELECT row_id AS registration_id, admission_id, student_id, registered,
       accumulated_fail_ratio, expected_credits
FROM ${panel_features}
WHERE set_type = 'TEST'
