SELECT series, if(value < whisker_low, 'low', 'high') AS side, value, count(*) AS n_values
FROM ${raw_series}
JOIN ${box_summary} USING (series)
WHERE value NOT BETWEEN whisker_low AND whisker_high
GROUP BY ALL
