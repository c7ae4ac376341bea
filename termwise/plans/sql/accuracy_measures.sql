-- The accuracy of each segment of the table "scored", with the columns completed and error.
SELECT segment,
       count(error) AS n_rows,
       avg(error) AS mean_error,
       sqrt(avg(error * error)) AS rmse,
       avg(abs(error)) AS mae,
       if(count(DISTINCT completed) > 1, 1 - avg(error * error) / var_pop(completed), NULL) AS r2,
       100 * avg(abs(error / nullif(completed, 0))) AS mape,
       100 * avg((abs(error) < 1)::INTEGER) AS within_1_pct,
       100 * avg((abs(error) <= 0.5)::INTEGER) AS within_half_pct
FROM scored
GROUP BY segment
