SELECT x_column,
       floor(if(x_column = 'registered', x, x * 10))::BIGINT AS x_bin,
       floor(completed)::BIGINT AS completed_bin,
       count(*) AS n_records
FROM ${record_numbers} UNPIVOT (x FOR x_column IN (registered, gpa, cpa))
WHERE completed IS NOT NULL
GROUP BY ALL
