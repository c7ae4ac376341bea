WITH seen AS (
    SELECT DISTINCT column_name, coalesce(category, 'nan') AS category
    FROM ${clean_records}
    UNPIVOT INCLUDE NULLS (
        category FOR column_name IN (admit_method, subject_group, major, priority_area, faculty)
    )
    WHERE term_order <= 20231
)
SELECT *, (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INTEGER AS code
FROM seen
