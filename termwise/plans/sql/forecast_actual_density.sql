SELECT y_column, floor(pred_completed)::BIGINT AS pred_bin, floor(y)::BIGINT AS y_bin,
       count(*) AS n_rows
FROM ${matched_forecasts} UNPIVOT (y FOR y_column IN (completed, error, abs_error))
GROUP BY ALL
