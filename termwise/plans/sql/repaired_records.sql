-- Records with their admissions and values in range, empty terms included.
WITH repaired AS (
    SELECT record_id, student_id, term, ${term_order} AS term_order,
           CASE WHEN gpa < 0 THEN 0 WHEN gpa > 4 THEN 4 ELSE gpa END AS gpa,
           CASE WHEN cpa < 0 THEN 0 WHEN cpa > 4 THEN 4 ELSE cpa END AS cpa,
           registered,
           least(completed, registered) AS completed
    FROM ${typed_records}
)
SELECT record_id, admission_id, student_id, term, term_order, gpa, cpa, registered, completed,
       admit_year, admit_method, subject_group, major, priority_area, faculty,
       entry_score, cutoff_score,
       least(greatest(completed / (registered + 1e-9), 0), 1) AS completion_rate,
       entry_score - cutoff_score AS admission_gap
FROM repaired
LEFT JOIN ${admission_numbers} USING (student_id)
