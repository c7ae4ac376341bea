WITH lines AS (
    SELECT *,
           row_number() OVER (PARTITION BY student_id, term_order) AS copy_no,
           EXISTS (FROM admissions WHERE admissions.student_id = dated.student_id) AS is_admitted
    FROM (SELECT *, ${term_order} AS term_order FROM ${typed_records}) AS dated
)
SELECT count(*) AS n_records,
       count(*) FILTER (term_order = 0) AS n_unreadable_term,
       count(*) FILTER (term_order > 20232) AS n_after_validation,
       count(*) FILTER (registered = 0) AS n_zero_credit,
       count(*) FILTER (NOT is_admitted) AS n_without_admission,
       count(*) FILTER (copy_no > 1 AND student_id IS NOT NULL AND term_order <> 0) AS n_repeated,
       (SELECT count(*) FROM ${repaired_records} WHERE registered <= 0) AS n_dropped,
       (SELECT count(*) FROM ${clean_records}) AS n_clean
FROM lines
