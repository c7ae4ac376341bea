-- The raw records with their four measures read as numbers.
WITH cast_cells AS (
    SELECT record_id, student_id, term,
           try_cast(regexp_extract(
               COLUMNS(['gpa', 'cpa', 'registered', 'completed']), ${decimal_pattern}, 1
           ) AS DOUBLE)
    FROM academic_records
)
SELECT record_id, student_id, term,
       if(abs(gpa) < 1e9, gpa, NULL) AS gpa,
       if(abs(cpa) < 1e9, cpa, NULL) AS cpa,
       if(abs(registered) < 1e9, registered, NULL) AS registered,
       if(abs(completed) < 1e9, completed, NULL) AS completed
FROM cast_cells
