-- Cleaned records paired with the past forecasts for them, and the errors of model a.
WITH issued AS (
    SELECT * EXCLUDE (term), ${term_order} AS term_order FROM past_forecasts WHERE isfinite(rate_a)
)
SELECT *,
       least(greatest(rate_a, 0), 1) * registered AS pred_completed,
       completed - pred_completed AS error,
       abs(error) AS abs_error
FROM ${clean_records}
JOIN issued USING (student_id, term_order)
WHERE term_order <> 0
