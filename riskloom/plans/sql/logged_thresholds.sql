SELECT run_id, metric_value AS threshold FROM {{last_metrics}} WHERE metric = 'threshold_optimal'
