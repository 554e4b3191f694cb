-- The last value that each run logged under each metric name.
SELECT run_id, entry.name AS metric, if(isnan(entry.value), NULL, entry.value) AS metric_value
FROM (SELECT run_id, unnest(metrics) AS entry, generate_subscripts(metrics, 1) AS position FROM experiment_runs)
WHERE entry.name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, entry.name ORDER BY position DESC) = 1
