SELECT student_id,
       row_number() OVER (PARTITION BY student_id ORDER BY term_order, record_id, admission_id)
           AS term_number,
       term, gpa, cpa, registered, completed,
       round_even(completed / registered * 100 * 10, 0) / 10 AS completion_pct
FROM ${clean_records}
WHERE student_id IS NOT NULL
