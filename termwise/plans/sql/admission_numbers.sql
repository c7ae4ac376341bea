-- The raw admissions with their two scores read as numbers.
WITH cast_cells AS (
    SELECT * EXCLUDE (entry_score, cutoff_score),
           try_cast(regexp_extract(
               COLUMNS(['entry_score', 'cutoff_score']), ${decimal_pattern}, 1
           ) AS DOUBLE)
    FROM admissions
)
SELECT * REPLACE (
    if(abs(entry_score) < 1e9, entry_score, NULL) AS entry_score,
    if(abs(cutoff_score) < 1e9, cutoff_score, NULL) AS cutoff_score
)
FROM cast_cells
