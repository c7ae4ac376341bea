SELECT record_id, admission_id, student_id, term_order, term_number,
       prev_gpa, prev_cpa, prev_completed, prev_registered, grade_momentum, prev_completion_rate,
       first_term_flag, failed_last_term, aggressive_recovery
FROM ${feature_table}
