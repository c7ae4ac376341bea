WITH segments AS (
    SELECT dimension, segment, registered, completed
    FROM (
        SELECT coalesce(admit_method, 'nan') AS admit_method, admit_year::VARCHAR AS admit_year,
               gpa_band, registered, completed
        FROM ${banded_records}
    )
    UNPIVOT (segment FOR dimension IN (admit_method, admit_year, gpa_band))
    UNION ALL
    SELECT 'gpa_band', unnest(['weak', 'average', 'fair', 'good', 'excellent']), NULL, NULL
)
SELECT dimension, segment, count(registered) AS n_records,
       avg(registered::DOUBLE) AS mean_registered,
       avg(completed::DOUBLE) AS mean_completed,
       round_even(mean_completed / mean_registered * 100 * 100, 0) / 100 AS completion_pct
FROM segments
GROUP BY dimension, segment
