-- Equal-width bins of the table "samples", with the columns series, value and n_bins.
WITH ranges AS (
    SELECT series, n_bins, count(*) AS total,
           min(value) - if(min(value) = max(value), 0.5, 0) AS low,
           max(value) + if(min(value) = max(value), 0.5, 0) AS high
    FROM samples
    GROUP BY series, n_bins
),
placed AS (
    SELECT series, value, least(floor((value - low) / (high - low) * n_bins), n_bins - 1) AS bin
    FROM samples JOIN ranges USING (series, n_bins)
)
SELECT series, bin::INTEGER AS bin,
       low + bin * (high - low) / n_bins AS bin_start,
       low + (bin + 1) * (high - low) / n_bins AS bin_end,
       count(value) AS n_values,
       count(value) / (total * (high - low) / n_bins) AS density
FROM (SELECT *, unnest(range(n_bins)) AS bin FROM ranges)
LEFT JOIN placed USING (series, bin)
GROUP BY series, bin, low, high, n_bins, total
