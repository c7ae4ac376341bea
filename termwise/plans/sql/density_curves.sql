WITH samples AS (
    SELECT replace(series, 'exam_', '') AS series, value
    FROM ${raw_series}
    WHERE series IN ('gpa', 'cpa', 'registered', 'completed') OR starts_with(series, 'exam_')
),
curves AS (
    SELECT series, count(*) AS n, min(value) AS low, max(value) AS high,
           stddev_samp(value) * pow(count(*), -0.2) AS bandwidth
    FROM samples
    GROUP BY series
    HAVING low < high
),
points AS (
    SELECT *, low + point_no * (high - low) / 499 AS x
    FROM (SELECT *, unnest(range(500))::INTEGER AS point_no FROM curves)
)
SELECT series, point_no, x,
       sum(copies * exp(-pow((x - value) / bandwidth, 2) / 2)) / (n * bandwidth * sqrt(2 * pi()))
           AS density,
       if(series IN ('gpa', 'cpa'), density * n * 0.1, NULL) AS scaled_count
FROM points
JOIN (SELECT series, value, count(*) AS copies FROM samples GROUP BY series, value) USING (series)
GROUP BY series, point_no, x, n, bandwidth
