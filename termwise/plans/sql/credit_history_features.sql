SELECT record_id, admission_id, student_id, term_order, registered,
       total_credits_failed, accumulated_fail_ratio, credit_velocity, expected_credits, load_factor
FROM ${feature_table}
