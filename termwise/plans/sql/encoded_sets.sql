-- The stacked sets with the code of each category.
WITH dictionary AS (
    SELECT map_from_entries(list((column_name || '=' || category, code))) AS codes
    FROM ${category_codes}
)
SELECT stacked.*,
       coalesce(codes['admit_method=' || coalesce(admit_method, 'nan')], -1) AS admit_method_code,
       coalesce(codes['subject_group=' || coalesce(subject_group, 'nan')], -1)
           AS subject_group_code,
       coalesce(codes['major=' || coalesce(major, 'nan')], -1) AS major_code,
       coalesce(codes['priority_area=' || coalesce(priority_area, 'nan')], -1)
           AS priority_area_code,
       coalesce(codes['faculty=' || coalesce(faculty, 'nan')], -1) AS faculty_code
FROM ${stacked_sets} AS stacked, dictionary
