WITH scaled AS (
    SELECT record_id, admission_id, 'z_' || name AS name,
           if(
               min(value) OVER measure = max(value) OVER measure,
               0,
               (value - avg(value) OVER measure) / stddev_pop(value) OVER measure
           ) AS z
    FROM ${complete_cells}
    WINDOW measure AS (PARTITION BY name)
)
SELECT *
FROM scaled
PIVOT (
    any_value(z)
    FOR name IN ('z_gpa', 'z_cpa', 'z_registered', 'z_completed', 'z_entry_score', 'z_cutoff_score')
)
