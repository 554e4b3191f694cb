SELECT run_id, metric, if(metric_value IS NULL, NULL, threshold_pct / 100) AS threshold, metric_value
FROM {{threshold_sweep}}
UNPIVOT INCLUDE NULLS (
    metric_value FOR metric IN (accuracy, "precision", recall, specificity, f1, roc_auc, fbeta, custom_cost))
WHERE data_split = 'train'
QUALIFY row_number() OVER (
    PARTITION BY run_id, metric ORDER BY if(metric = 'custom_cost', 1, -1) * metric_value, threshold_pct) = 1
