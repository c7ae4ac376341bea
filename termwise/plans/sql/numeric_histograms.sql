WITH samples AS (
    SELECT *, if(series IN ('registered', 'completed'), 30, 50) AS n_bins
    FROM ${raw_series}
    WHERE series NOT IN ('admit_year', 'exam_entry_score', 'exam_cutoff_score')
)
SELECT * EXCLUDE (density) FROM ${histogram_bins}
