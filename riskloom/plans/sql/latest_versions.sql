SELECT model_name, max(model_version) AS model_version FROM model_registry GROUP BY model_name
