SELECT student_id, record_id, admission_id, term_order, admit_year, entry_score,
       gpa, cpa, registered, completed, completion_pct, risk_status
FROM ${banded_records}
WHERE student_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY student_id ORDER BY term_order DESC, record_id DESC, admission_id DESC
) = 1
