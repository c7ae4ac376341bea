-- Box summaries of the table "samples", with the columns series and value.
WITH quartiles AS (
    SELECT series,
           quantile_cont(value, 0.25) AS q1,
           quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low_fence,
           q3 + 1.5 * (q3 - q1) AS high_fence
    FROM samples
    GROUP BY series
)
SELECT series, count(*) AS n_values, q1, median, q3,
       min(value) FILTER (value >= low_fence) AS whisker_low,
       max(value) FILTER (value <= high_fence) AS whisker_high,
       count(*) FILTER (value < low_fence) AS n_low,
       count(*) FILTER (value > high_fence) AS n_high
FROM samples JOIN quartiles USING (series)
GROUP BY series, q1, median, q3
