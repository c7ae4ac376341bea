SELECT count(pct) AS n_values, count(*) - count(pct) AS n_skipped,
       avg(pct) AS mean_pct, median(pct) AS median_pct
FROM (SELECT completed / nullif(registered, 0) * 100 AS pct FROM ${record_numbers})
