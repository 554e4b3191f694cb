WITH cells AS MATERIALIZED {{feature_cells}},
names AS (SELECT DISTINCT feature FROM cells),
known AS (SELECT * FROM cells WHERE isfinite(value)),
pairs AS (
    SELECT x.feature AS feature_1, y.feature AS feature_2, count(*) AS shared,
           CASE WHEN min(x.value) < max(x.value) AND min(y.value) < max(y.value) THEN corr(x.value, y.value) END
               AS correlation
    FROM known x JOIN known y ON x.sk_id_curr = y.sk_id_curr AND x.feature < y.feature
    GROUP BY ALL
)
SELECT feature_1, feature_2, coalesce(shared, 0) AS pair_count, correlation
FROM (SELECT x.feature AS feature_1, y.feature AS feature_2 FROM names x JOIN names y ON x.feature < y.feature)
LEFT JOIN pairs USING (feature_1, feature_2)
