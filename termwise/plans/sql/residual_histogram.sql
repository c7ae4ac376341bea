WITH samples AS (
    SELECT 'error' AS series, error AS value, 50 AS n_bins FROM ${matched_forecasts}
)
SELECT * EXCLUDE (series, density) FROM ${histogram_bins}
