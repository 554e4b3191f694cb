WITH served AS (SELECT lower(feature) AS feature, mean_importance FROM {{mean_split_counts}}),
losses AS (
    SELECT if(second.mean_importance < first.mean_importance, feature_2, feature_1) AS loser
    FROM {{correlation_matrix}}
    JOIN served first ON first.feature = feature_1
    JOIN served second ON second.feature = feature_2
    WHERE abs(correlation) > 0.7
)
SELECT feature, mean_importance, count(loser) AS lost_pairs, count(loser) = 0 AS kept
FROM served LEFT JOIN losses ON loser = feature
GROUP BY feature, mean_importance
