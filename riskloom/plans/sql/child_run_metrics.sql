SELECT * EXCLUDE (start_time, run_status) FROM {{child_runs}} JOIN {{last_metrics}} USING (run_id)
