WITH samples AS (
    SELECT replace(series, 'exam_', '') AS series, value, 30 AS n_bins
    FROM ${raw_series}
    WHERE starts_with(series, 'exam_')
)
SELECT * FROM ${histogram_bins}
