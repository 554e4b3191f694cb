WITH fresh AS (
    SELECT child.run_id, child.start_time,
           coalesce(parent.run_name, 'no_parent') || '_' || replace(lower(child.run_name), ' ', '_') AS model_name
    FROM experiment_runs child LEFT JOIN experiment_runs parent ON parent.run_id = child.parent_run_id
    WHERE child.run_status = 'FINISHED' AND child.parent_run_id IS NOT NULL AND child.run_name IS NOT NULL
      AND child.run_id NOT IN (SELECT run_id FROM model_registry)
), merged AS (
    SELECT run_id, model_name, model_version, model_alias FROM model_registry
    UNION ALL
    SELECT run_id, model_name,
           (coalesce(highest, 0) + row_number() OVER (PARTITION BY model_name ORDER BY start_time, run_id))::INT, NULL
    FROM fresh
    LEFT JOIN (SELECT model_name, max(model_version) AS highest FROM model_registry GROUP BY ALL) USING (model_name)
)
SELECT *, model_version = max(model_version) OVER (PARTITION BY model_name) AS is_latest FROM merged
