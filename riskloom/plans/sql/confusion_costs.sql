SELECT run_id, data_split,
       count(*) FILTER (target = 0 AND probability <= 0.5) AS tn,
       count(*) FILTER (target = 0 AND probability > 0.5) AS fp,
       count(*) FILTER (target = 1 AND probability <= 0.5) AS fn,
       count(*) FILTER (target = 1 AND probability > 0.5) AS tp,
       (fp + 10 * fn) / count(*) AS custom_cost
FROM {{usable_scores}}
GROUP BY run_id, data_split
