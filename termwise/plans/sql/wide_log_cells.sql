-- Every cell of a run log with a column per field, where an entry's last value of a field wins.
WITH runs AS MATERIALIZED (
    SELECT row_number() OVER () AS run_no,
           [{'field': 'timestamp', 'text': strftime(logged_at, '%Y-%m-%d %H:%M:%S')},
            {'field': 'experiment', 'text': experiment}]
           || [{'field': m.name, 'text': if(isnan(m.value), NULL, m.value::VARCHAR)}
               FOR m IN coalesce(metrics, [])]
           || [{'field': 'param_' || p.name, 'text': p.value}
               FOR p IN coalesce(params, [])] AS items
    FROM (SELECT * FROM experiment_runs UNION ALL SELECT * FROM imported_runs)
),
cells AS (
    SELECT run_no, item.field AS field, nullif(item.text, '') AS text
    FROM (SELECT run_no, unnest(items) AS item, generate_subscripts(items, 1) AS k FROM runs)
    WHERE item.field IS NOT NULL
    QUALIFY k = max(k) OVER (PARTITION BY run_no, item.field)
),
entries AS (
    SELECT run_no,
           max(text) FILTER (field = 'experiment') AS experiment,
           max(text) FILTER (field = 'timestamp') AS logged_at
    FROM cells
    GROUP BY run_no
)
SELECT experiment, logged_at, field,
       if(starts_with(field, 'param_'), NULL, text)::DOUBLE AS metric_value,
       if(starts_with(field, 'param_'), text, NULL) AS param_value
FROM entries
CROSS JOIN (SELECT DISTINCT field FROM cells WHERE field NOT IN ('timestamp', 'experiment'))
LEFT JOIN cells USING (run_no, field)
