SELECT experiment, parent_run_name, run_id, model, entry.name AS param, entry.value AS param_value
FROM {{child_runs}}
JOIN (SELECT run_id, unnest(params) AS entry, generate_subscripts(params, 1) AS position FROM experiment_runs)
    USING (run_id)
WHERE model IS NOT NULL AND entry.name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, entry.name ORDER BY position DESC) = 1
