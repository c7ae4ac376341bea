WITH rules AS (
    SELECT term_order, registered, completed,
           1 - accumulated_fail_ratio AS history,
           prev_completion_rate AS last_term,
           prev_gpa / 2 AS grade
    FROM ${feature_table}
    WHERE term_order <> 0
),
scored AS (
    SELECT {'term_order': term_order, 'baseline': baseline} AS segment, completed,
           completed - least(greatest(rate, 0), 1) * registered AS error
    FROM rules UNPIVOT (rate FOR baseline IN (history, last_term, grade))
)
SELECT segment.term_order, segment.baseline, n_rows, rmse, mae, mean_error
FROM ${accuracy_measures}
