-- Every number of the raw tables. National-exam scores appear again under names of their own.
SELECT series, value
FROM (SELECT *, completed / nullif(registered, 0) * 100 AS completion_pct FROM ${record_numbers})
UNPIVOT (value FOR series IN (gpa, cpa, registered, completed, completion_pct))
UNION ALL
SELECT series, value
FROM (
    SELECT admit_year::DOUBLE AS admit_year, entry_score, cutoff_score,
           if(admit_method IN ('1', '100'), entry_score, NULL) AS exam_entry_score,
           if(admit_method IN ('1', '100'), cutoff_score, NULL) AS exam_cutoff_score
    FROM ${admission_numbers}
)
UNPIVOT (value FOR series IN (COLUMNS(*)))
