WITH samples AS (
    SELECT coalesce(admit_method, 'nan') AS series, error AS value FROM ${matched_forecasts}
)
SELECT * RENAME (series AS admit_method) FROM ${boxes}
