SELECT table_name, column_name, n_missing, missing_pct
FROM ${raw_table_profile}
WHERE n_missing > 0
