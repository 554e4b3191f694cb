-- The Mann-Whitney form: the positives' mean ranks, less the lowest sum they could have.
WITH ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY run_id, scope ORDER BY probability)
               + (count(*) OVER (PARTITION BY run_id, scope, probability) - 1) / 2 AS mean_rank
    FROM (SELECT *, unnest(['fold_' || fold, 'overall']) AS scope FROM {{usable_scores}} WHERE fold IS NOT NULL)
)
SELECT run_id, scope, count(*) FILTER (target = 1) AS positives, count(*) FILTER (target = 0) AS negatives,
       (sum(target * mean_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY run_id, scope
