-- Reads a query named "inputs" with id, feature and value, and decides each id with every registered model.
WITH RECURSIVE scaled AS MATERIALIZED (SELECT id, run_id, name AS feature, weight, z FROM {{scaled_inputs}}),
nodes AS MATERIALIZED (SELECT run_id, unnest(nodes, recursive := true) FROM model_registry),
walk AS (
    SELECT id, run_id, tree, node FROM (SELECT DISTINCT id, run_id FROM scaled) JOIN nodes USING (run_id) WHERE node = 0
    UNION ALL
    SELECT id, run_id, tree, if(z <= split_value, left_node, right_node)
    FROM walk JOIN nodes USING (run_id, tree, node) JOIN scaled USING (id, run_id, feature)
), terms AS (
    SELECT id, run_id, leaf_value AS term FROM walk JOIN nodes USING (run_id, tree, node) WHERE feature IS NULL
    UNION ALL
    SELECT id, run_id, weight * z FROM scaled
)
SELECT id, model_name, model_version, model_alias,
       1 / (1 + exp(-(intercept + sum(term)))) AS class_1,
       1 - class_1 AS class_0,
       (class_1 >= threshold)::INT AS predicted_class,
       if(class_1 >= threshold, 'Rejected', 'Accepted') AS prediction
FROM terms JOIN model_registry USING (run_id)
GROUP BY id, model_name, model_version, model_alias, intercept, threshold
