WITH blended AS (
    SELECT *,
           0.4 * least(greatest(rate_a, 0), registered)
           + 0.3 * least(greatest(rate_b, 0), registered)
           + 0.3 * least(greatest(rate_c, 0), registered) AS weighted_rate
    FROM ${matched_forecasts}
    WHERE isfinite(rate_b) AND isfinite(rate_c)
)
SELECT record_id, admission_id, forecast_id, student_id, term_order, registered, completed,
       least(greatest(rate_a, 0), 1) * registered AS credits_a,
       least(greatest(rate_b, 0), 1) * registered AS credits_b,
       least(greatest(rate_c, 0), 1) * registered AS credits_c,
       least(weighted_rate, 1) * registered AS weighted_blend,
       (credits_a + credits_b + credits_c) / 3 AS mean_blend
FROM blended
