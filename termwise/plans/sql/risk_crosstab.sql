SELECT dimension, segment, count(*) AS n_records,
       count(*) FILTER (risk_band = 'high') / n_records * 100 AS high_pct,
       count(*) FILTER (risk_band = 'medium') / n_records * 100 AS medium_pct,
       count(*) FILTER (risk_band = 'low') / n_records * 100 AS low_pct,
       count(*) FILTER (risk_band = 'stable') / n_records * 100 AS stable_pct
FROM (
    SELECT risk_band, gpa_group, coalesce(admit_method, 'nan') AS admit_method
    FROM ${banded_records}
    WHERE risk_band IS NOT NULL
)
UNPIVOT (segment FOR dimension IN (gpa_group, admit_method))
GROUP BY dimension, segment
