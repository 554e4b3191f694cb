WITH figures AS (
    SELECT run_id,
           max(metric_value) FILTER (metric = 'test_custom_cost') AS test_custom_cost,
           max(metric_value) FILTER (metric = 'test_roc_auc') AS test_roc_auc,
           max(metric_value) FILTER (metric = 'test_accuracy') AS test_accuracy
    FROM {{last_metrics}}
    GROUP BY run_id
), candidates AS (
    SELECT experiment, parent_run_name || '_' || replace(lower(model), ' ', '_') AS model_key, run_id, parent_run_name,
           model, test_custom_cost, test_roc_auc, test_accuracy
    FROM {{runs_by_keyword}} JOIN figures USING (run_id) JOIN experiment_runs USING (experiment, run_id)
    WHERE model IS NOT NULL AND coalesce(test_custom_cost, test_roc_auc, test_accuracy) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY experiment, model_key ORDER BY start_time DESC, run_id) = 1
), ranked AS (
    -- The mean of a tie's first position and its last.
    SELECT *,
           if(test_custom_cost IS NULL, NULL, (rank() OVER cost + count(*) OVER cost) / 2) AS rank_custom_cost,
           if(test_roc_auc IS NULL, NULL, (rank() OVER auc + count(*) OVER auc) / 2) AS rank_roc_auc,
           if(test_accuracy IS NULL, NULL, (rank() OVER accuracy + count(*) OVER accuracy) / 2) AS rank_accuracy
    FROM candidates
    WINDOW cost AS (PARTITION BY experiment ORDER BY test_custom_cost),
           auc AS (PARTITION BY experiment ORDER BY test_roc_auc DESC),
           accuracy AS (PARTITION BY experiment ORDER BY test_accuracy DESC)
)
SELECT *, list_sum([rank_custom_cost, rank_roc_auc, rank_accuracy]) AS composite_score,
       (row_number() OVER (PARTITION BY experiment ORDER BY composite_score, model_key))::INT AS place
FROM ranked
