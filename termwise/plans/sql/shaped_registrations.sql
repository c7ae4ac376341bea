-- Registrations in the shape of cleaned records, each in the term that it names.
WITH cast_cells AS (
    SELECT *, try_cast(regexp_extract(registered, ${decimal_pattern}, 1) AS DOUBLE) AS credits
    FROM registrations
)
SELECT registration_id, admission_id, student_id, term, ${term_order} AS term_order,
       0::DOUBLE AS gpa, 0::DOUBLE AS cpa,
       if(abs(credits) < 1e9, trunc(credits), 0)::BIGINT AS registered,
       0::BIGINT AS completed,
       admit_year, admit_method, subject_group, major, priority_area, faculty,
       entry_score, cutoff_score,
       entry_score - cutoff_score AS admission_gap
FROM cast_cells
LEFT JOIN ${admission_numbers} USING (student_id)
