SELECT child.experiment, parent.run_name AS parent_run_name, child.run_id, child.run_name AS model, child.parent_run_id,
       child.run_status
FROM experiment_runs parent
JOIN experiment_runs child ON child.experiment = parent.experiment AND child.parent_run_id = parent.run_id
WHERE parent.parent_run_id IS NULL AND contains(parent.run_name, 'model_selection')
