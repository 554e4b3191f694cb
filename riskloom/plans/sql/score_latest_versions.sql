WITH inputs AS (SELECT request_id AS id, feature, feature_value AS value FROM {{parse_requests}})
SELECT id AS request_id, model_name, model_version, class_1, predicted_class, prediction
FROM {{model_decisions}} JOIN {{latest_versions}} USING (model_name, model_version)
