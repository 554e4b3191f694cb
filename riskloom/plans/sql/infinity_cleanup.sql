SELECT feature,
       count(*) FILTER (isinf(value)) AS infinite_count,
       count(*) FILTER (value IS NULL OR isinf(value)) AS missing_count,
       missing_count / count(*) AS missing_share,
       min(value) FILTER (isfinite(value)) AS min_value,
       max(value) FILTER (isfinite(value)) AS max_value
FROM {{feature_cells}}
WHERE feature != 'target'
GROUP BY feature
