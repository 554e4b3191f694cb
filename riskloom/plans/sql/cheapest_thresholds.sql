SELECT run_id, threshold_pct AS best_pct, custom_cost AS train_cost
FROM {{threshold_sweep}}
WHERE data_split = 'train'
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY custom_cost, threshold_pct) = 1
