-- The six measures of every pair of a record and an admission that has them all.
SELECT record_id, admission_id, name, value
FROM (FROM ${record_numbers} JOIN ${admission_numbers} USING (student_id))
UNPIVOT (value FOR name IN (gpa, cpa, registered, completed, entry_score, cutoff_score))
QUALIFY count(*) OVER (PARTITION BY record_id, admission_id) = 6
