SELECT set_type, row_id, admission_id, student_id, term_order,
       gpa, cpa, registered, completed, completion_rate
FROM ${stacked_sets}
