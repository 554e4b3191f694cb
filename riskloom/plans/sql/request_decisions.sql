WITH inputs AS (SELECT request_id AS id, feature, feature_value AS value FROM {{parse_requests}})
SELECT request_id, received_at, outcome, prediction, predicted_class, class_0, class_1
FROM (SELECT DISTINCT request_id, received_at FROM scoring_requests)
JOIN {{validate_requests}} USING (request_id)
LEFT JOIN {{model_decisions}} ON id = request_id AND model_alias = 'champion'
