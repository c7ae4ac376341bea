WITH counted AS (
    SELECT band, count(record_id) AS n_records
    FROM unnest(['high', 'medium', 'low', 'stable', 'none']) AS bands (band)
    LEFT JOIN ${completion_bands} ON coalesce(risk_band, 'none') = band
    GROUP BY band
)
SELECT band AS risk_band, n_records,
       if(band = 'none', NULL, n_records)
           / nullif(sum(n_records) FILTER (band <> 'none') OVER (), 0) * 100 AS share_pct
FROM counted
