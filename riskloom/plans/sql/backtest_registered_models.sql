WITH inputs AS MATERIALIZED (
    SELECT sk_id_curr AS id, feature, value FROM {{feature_cells}} SEMI JOIN application_train USING (sk_id_curr)
), decisions AS (
    SELECT model_name, model_version, target, predicted_class,
           max(predicted_class) FILTER (model_alias = 'champion') OVER (PARTITION BY id) AS champion_class
    FROM {{model_decisions}} JOIN application_train ON id = sk_id_curr
), counts AS (
    SELECT run_id, model_name, model_version, model_alias,
           count(*) FILTER (target = 0 AND predicted_class = 0) AS tn,
           count(*) FILTER (target = 0 AND predicted_class = 1) AS fp,
           count(*) FILTER (target = 1 AND predicted_class = 0) AS fn,
           count(*) FILTER (target = 1 AND predicted_class = 1) AS tp,
           count(*) FILTER (predicted_class > champion_class) AS newly_rejected,
           count(*) FILTER (predicted_class < champion_class) AS newly_accepted
    FROM model_registry LEFT JOIN decisions USING (model_name, model_version)
    GROUP BY ALL
), scorecard AS (
    SELECT *, coalesce((fp + 10 * fn) / nullif(tn + fp + fn + tp, 0), 0) AS custom_cost,
           (tp * (tn + fp) + tn * (tp + fn)) / nullif(2 * (tp + fn) * (tn + fp), 0) AS roc_auc,
           coalesce((tn + tp) / nullif(tn + fp + fn + tp, 0), 0) AS accuracy
    FROM counts
), scored AS (
    SELECT *, rank() OVER (ORDER BY custom_cost) + (count(*) OVER (PARTITION BY custom_cost) - 1) / 2
            + rank() OVER (ORDER BY accuracy DESC) + (count(*) OVER (PARTITION BY accuracy) - 1) / 2
            + IF(roc_auc IS NULL, 0, rank() OVER (ORDER BY roc_auc DESC) + (count(*) OVER (PARTITION BY roc_auc) - 1) / 2)
           AS composite_score
    FROM scorecard
)
SELECT *, row_number() OVER (ORDER BY composite_score, model_name, model_version DESC)::INT AS place FROM scored
