WITH samples AS (
    SELECT series, value, if(series IN ('gpa', 'cpa'), 40, 30) AS n_bins
    FROM ${clean_records} UNPIVOT (value FOR series IN (registered, completed, gpa, cpa))
)
SELECT * FROM ${histogram_bins}
