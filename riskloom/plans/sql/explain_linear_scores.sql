WITH inputs AS (SELECT request_id AS id, feature, feature_value AS value FROM {{parse_requests}})
SELECT id AS request_id, model_name, feature, z AS scaled_value, weight * z AS attribution, intercept AS base_value,
       intercept + sum(weight * z) OVER (PARTITION BY id, model_name) AS margin
FROM {{scaled_inputs}} JOIN {{latest_versions}} USING (model_name, model_version)
WHERE model_kind = 'linear'
