WITH cells AS (
    SELECT name AS feature, value, TRUE AS is_train
    FROM {{feature_cells}}
    SEMI JOIN application_train USING (sk_id_curr)
    JOIN {{registered_features}} ON lower(name) = feature AND model_alias = 'champion'
    UNION ALL
    SELECT feature, feature_value, FALSE FROM {{parse_requests}}
), steps AS (
    SELECT *,
           count(value) FILTER (is_train) OVER so_far / nullif(count(value) FILTER (is_train) OVER whole, 0)
               AS train_share,
           count(value) FILTER (NOT is_train) OVER so_far / nullif(count(value) FILTER (NOT is_train) OVER whole, 0)
               AS request_share
    FROM (SELECT * REPLACE (if(isfinite(value), value, NULL) AS value) FROM cells)
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY value)
)
SELECT feature,
       avg((value IS NULL)::INT) FILTER (is_train) AS train_missing_share,
       avg((value IS NULL)::INT) FILTER (NOT is_train) AS request_missing_share,
       max(abs(train_share - request_share)) AS distance
FROM steps
GROUP BY feature
