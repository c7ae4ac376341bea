-- Every scoring row led through every tree of the newest saved model.
WITH RECURSIVE model AS (SELECT * FROM saved_models ORDER BY model_id DESC LIMIT 1),
coming AS MATERIALIZED (SELECT * FROM ${model_matrix} WHERE set_type = 'TEST'),
numbers AS (
    SELECT row_id, admission_id, name, x
    FROM (SELECT row_id, admission_id,
                 COLUMNS(* EXCLUDE (set_type, row_id, admission_id, student_id))::DOUBLE
          FROM coming)
    UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE (row_id, admission_id))))
    WHERE NOT ends_with(name, '_code')
),
texts AS (
    SELECT registration_id AS row_id, admission_id, column_name, coalesce(text, 'nan') AS category
    FROM ${clean_scoring_rows}
    UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (admit_method, subject_group, major, priority_area, faculty)
    )
),
cells AS MATERIALIZED (
    SELECT * FROM numbers
    UNION ALL
    SELECT row_id, admission_id, column_name || '_code', coalesce(code, -1)
    FROM texts
    LEFT JOIN (SELECT unnest(codes, recursive := true) FROM model) USING (column_name, category)
),
tree_nodes AS MATERIALIZED (
    SELECT * EXCLUDE (inputs), inputs[input + 1] AS name
    FROM (SELECT tree_id, weight, inputs, unnest(nodes, recursive := true)
          FROM saved_trees JOIN model USING (model_id))
),
walks AS (
    SELECT row_id, admission_id, tree_id, node FROM coming, tree_nodes WHERE node = 0
    UNION ALL
    SELECT walks.row_id, walks.admission_id, tree_id,
           if(coalesce(x <= threshold, missing_left), left_node, right_node)
    FROM walks
    JOIN tree_nodes USING (tree_id, node)
    JOIN cells ON cells.name = tree_nodes.name AND cells.row_id = walks.row_id
              AND cells.admission_id IS NOT DISTINCT FROM walks.admission_id
),
gains AS (
    SELECT row_id AS registration_id, admission_id AS admission, sum(weight * value) AS gain
    FROM walks JOIN tree_nodes USING (tree_id, node)
    GROUP BY ALL
)
SELECT registration_id, admission_id, student_id, registered, model_id,
       base_value + gain AS raw_output,
       least(greatest(raw_output, 0), 1) AS pred_rate,
       least(pred_rate * registered, registered) AS pred_completed
FROM coming
JOIN gains ON registration_id = row_id AND admission IS NOT DISTINCT FROM admission_id, model
