WITH served AS (SELECT name, position FROM {{registered_features}} WHERE model_alias = 'champion')
SELECT request_id,
       CASE WHEN NOT well_formed THEN 'malformed_request'
            WHEN count(name) > count(*)
                FILTER (regexp_full_match(text, 'NaN| *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'))
                THEN 'non_numeric_value'
            WHEN count(name) = 0 THEN 'empty_features'
            WHEN count(name) > count(position) THEN 'unknown_features'
            WHEN count(name) < (SELECT count(*) FROM served) THEN 'missing_features'
            ELSE 'valid' END AS outcome,
       if(well_formed, count(name), NULL)::INT AS feature_count
FROM {{request_members}} LEFT JOIN served USING (name)
GROUP BY request_id, well_formed
