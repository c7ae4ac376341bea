WITH scored AS (
    SELECT replace(model, 'credits_', '') AS segment, completed, completed - forecast AS error
    FROM ${blend_forecasts}
    UNPIVOT (forecast FOR model IN (credits_a, credits_b, credits_c, weighted_blend, mean_blend))
),
ranked AS (
    SELECT segment AS model, n_rows, rmse, mae, r2, within_half_pct,
           row_number() OVER (ORDER BY rmse, segment)::INTEGER AS model_rank
    FROM ${accuracy_measures}
)
SELECT *, model_rank = min(model_rank) FILTER (model IN ('a', 'b', 'c')) OVER () AS kept
FROM ranked
