WITH scored AS (
    SELECT 'all' AS segment, completed, error FROM ${matched_forecasts}
    UNION ALL
    SELECT 'all', NULL, NULL
)
SELECT * EXCLUDE (segment, mean_error) FROM ${accuracy_measures}
