SELECT term_order, count(*) AS n_rows,
       avg(pred_completed) AS mean_pred,
       stddev_pop(pred_completed) AS std_pred,
       min(pred_completed) AS min_pred,
       max(pred_completed) AS max_pred,
       count(*) FILTER (pred_completed < 5) AS n_under_5,
       count(*) FILTER (pred_completed >= 5 AND pred_completed < 10) AS n_5_to_10,
       count(*) FILTER (pred_completed >= 10 AND pred_completed < 15) AS n_10_to_15,
       count(*) FILTER (pred_completed >= 15) AS n_from_15,
       n_under_5 / n_rows * 100 AS pct_under_5,
       n_5_to_10 / n_rows * 100 AS pct_5_to_10,
       n_10_to_15 / n_rows * 100 AS pct_10_to_15,
       n_from_15 / n_rows * 100 AS pct_from_15
FROM ${matched_forecasts}
GROUP BY term_order
