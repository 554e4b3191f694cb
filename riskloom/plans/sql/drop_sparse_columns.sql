SELECT feature, count(*) - count(value) AS missing_count, 100 * missing_count / count(*) AS missing_pct,
       missing_pct < 50 AS kept
FROM {{feature_cells}}
WHERE feature != 'target'
GROUP BY feature
