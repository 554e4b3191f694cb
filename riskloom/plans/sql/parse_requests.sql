SELECT request_id, name AS feature, position AS feature_position,
       nullif(try_cast(text AS DOUBLE), 'NaN'::DOUBLE) AS feature_value
FROM {{request_members}} JOIN {{validate_requests}} USING (request_id) JOIN {{registered_features}} USING (name)
WHERE outcome = 'valid' AND model_alias = 'champion'
