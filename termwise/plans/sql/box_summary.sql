WITH samples AS (
    SELECT * FROM ${raw_series} WHERE series IN ('registered', 'completed', 'entry_score')
)
SELECT * FROM ${boxes}
