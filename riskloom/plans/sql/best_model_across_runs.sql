SELECT experiment, model_key, run_id, parent_run_name, model, test_custom_cost, test_roc_auc, test_accuracy,
       list_count([test_custom_cost, test_roc_auc, test_accuracy])::INT AS metrics_present, composite_score
FROM {{model_leaderboard}}
WHERE place = 1
