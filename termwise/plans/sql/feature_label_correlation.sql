WITH training AS (
    SELECT COLUMNS(* EXCLUDE (
        set_type, row_id, admission_id, student_id, term_order, completed,
        admit_method_code, subject_group_code, major_code, priority_area_code, faculty_code
    ))::DOUBLE
    FROM ${model_matrix}
    WHERE set_type = 'TRAIN'
),
pairs AS (
    SELECT feature, x, completion_rate AS y
    FROM training UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (completion_rate))))
)
SELECT feature, count(x) AS n_rows, ${pearson} AS correlation
FROM unnest([
    'registered', 'entry_score', 'cutoff_score', 'admission_gap', 'years_since_admission',
    'term_number', 'prev_gpa', 'prev_cpa', 'prev_completed', 'prev_registered', 'grade_momentum',
    'prev_completion_rate', 'first_term_flag', 'failed_last_term', 'aggressive_recovery',
    'gpa_trend_slope', 'gpa_volatility', 'total_credits_failed', 'accumulated_fail_ratio',
    'credit_velocity', 'expected_credits', 'load_factor'
]) AS inputs (feature)
LEFT JOIN pairs USING (feature)
GROUP BY feature
