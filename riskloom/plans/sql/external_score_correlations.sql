WITH cells AS (
    SELECT sk_id_curr, feature, value
    FROM {{application_features}}
    UNPIVOT INCLUDE NULLS (value FOR feature IN (target, ext_source_1, ext_source_2, ext_source_3, days_birth))
)
SELECT x.feature AS feature_1, y.feature AS feature_2, count(x.value + y.value) AS pair_count,
       CASE WHEN count(DISTINCT x.value) FILTER (y.value IS NOT NULL) > 1
             AND count(DISTINCT y.value) FILTER (x.value IS NOT NULL) > 1
            THEN corr(x.value, y.value) END AS correlation
FROM cells x JOIN cells y USING (sk_id_curr)
GROUP BY ALL
