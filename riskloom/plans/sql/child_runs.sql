WITH parents AS (
    SELECT *
    FROM experiment_runs
    WHERE run_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY experiment, run_name ORDER BY start_time DESC, run_id) = 1
)
SELECT child.experiment, parents.run_name AS parent_run_name, child.run_id, child.run_name AS model, child.start_time,
       child.run_status
FROM parents
JOIN experiment_runs child ON child.experiment = parents.experiment AND child.parent_run_id = parents.run_id
