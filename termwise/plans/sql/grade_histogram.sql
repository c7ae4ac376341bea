SELECT series, floor(value * 10)::BIGINT AS bin, bin / 10 AS bin_start, count(*) AS n_values
FROM ${raw_series}
WHERE series IN ('gpa', 'cpa')
GROUP BY series, bin
