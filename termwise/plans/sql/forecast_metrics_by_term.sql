WITH scored AS (SELECT term_order AS segment, completed, error FROM ${matched_forecasts})
SELECT segment AS term_order, n_rows, rmse, mae, mean_error, within_1_pct
FROM ${accuracy_measures}
