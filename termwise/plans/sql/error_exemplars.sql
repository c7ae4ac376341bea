WITH numbered AS (
    SELECT * EXCLUDE (error),
           row_number() OVER (ORDER BY abs_error, record_id, admission_id NULLS FIRST, forecast_id)
               - 1 AS place
    FROM ${forecast_errors}
),
cases AS (
    SELECT unnest(['best', 'median', 'worst']) AS case_name,
           unnest([0, count(*) // 2, first(place ORDER BY abs_error DESC, place)]) AS place
    FROM numbered
)
SELECT * EXCLUDE (place) FROM cases JOIN numbered USING (place)
