SELECT dimension, coalesce(category, 'nan') AS segment,
       count(*) AS n_rows,
       sqrt(avg(error * error)) AS rmse,
       row_number() OVER (
           PARTITION BY dimension ORDER BY round(rmse, 10), segment
       )::INTEGER AS segment_rank
FROM ${matched_forecasts}
UNPIVOT INCLUDE NULLS (category FOR dimension IN (admit_method, major))
GROUP BY dimension, segment
