SELECT record_id, admission_id, student_id, panel.term, admit_year,
       if(
           admit_year IS NULL OR term_year = 0,
           0,
           greatest(2 * (term_year::BIGINT - admit_year) + term_no, 1)
       ) AS terms_since_admission,
       2026 - admit_year AS years_since_admission
FROM ${clean_records} AS panel
JOIN ${term_keys} USING (record_id)
