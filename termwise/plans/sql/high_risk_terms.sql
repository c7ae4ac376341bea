SELECT record_id, admission_id, student_id, term_order, gpa, cpa, registered, completed,
       round_even(completion_pct * 10, 0) / 10 AS completion_pct
FROM ${banded_records}
WHERE risk_band = 'high'
