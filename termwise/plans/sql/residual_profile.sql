SELECT count(*) AS n_rows,
       avg(error) AS mean_error,
       stddev_pop(error) AS std_error,
       avg(abs_error) AS mean_abs_error,
       quantile_cont(abs_error, 0.10) AS p10,
       quantile_cont(abs_error, 0.25) AS p25,
       quantile_cont(abs_error, 0.50) AS p50,
       quantile_cont(abs_error, 0.75) AS p75,
       quantile_cont(abs_error, 0.90) AS p90,
       quantile_cont(abs_error, 0.95) AS p95,
       quantile_cont(abs_error, 0.99) AS p99
FROM ${matched_forecasts}
