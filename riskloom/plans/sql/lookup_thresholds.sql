SELECT experiment, parent_run_name, model, run_id, threshold
FROM {{child_runs}} LEFT JOIN {{logged_thresholds}} USING (run_id)
WHERE model IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY experiment, parent_run_name, model ORDER BY start_time, run_id DESC) = 1
