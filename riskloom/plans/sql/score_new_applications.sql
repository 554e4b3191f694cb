WITH inputs AS MATERIALIZED (
    SELECT sk_id_curr AS id, feature, value FROM {{feature_cells}} SEMI JOIN application_test USING (sk_id_curr)
), gaps AS (
    SELECT id, (count(*) FILTER (value IS NULL OR isinf(value)))::INT AS filled_features
    FROM {{scaled_inputs}}
    WHERE model_alias = 'champion'
    GROUP BY id
)
SELECT id AS sk_id_curr, filled_features, class_0, class_1, predicted_class, prediction
FROM {{model_decisions}} JOIN gaps USING (id)
WHERE model_alias = 'champion'
