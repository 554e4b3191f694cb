WITH counts AS (
    SELECT run_id, data_split, threshold_pct,
           count(*) FILTER (target = 0 AND probability < threshold_pct / 100) AS tn,
           count(*) FILTER (target = 0 AND probability >= threshold_pct / 100) AS fp,
           count(*) FILTER (target = 1 AND probability < threshold_pct / 100) AS fn,
           count(*) FILTER (target = 1 AND probability >= threshold_pct / 100) AS tp
    FROM (SELECT *, unnest(range(10, 100))::INT AS threshold_pct FROM {{usable_scores}})
    GROUP BY run_id, data_split, threshold_pct
)
SELECT *,
       (tp + tn) / (tn + fp + fn + tp) AS accuracy,
       if(tp = 0, 0, tp / (tp + fp)) AS "precision",
       if(tp = 0, 0, tp / (tp + fn)) AS recall,
       if(tn = 0, 0, tn / (tn + fp)) AS specificity,
       if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1,
       (tp * (tn + fp) + tn * (tp + fn)) / nullif(2 * (tp + fn) * (tn + fp), 0) AS roc_auc,
       if(tp = 0, 0, 5 * tp / (5 * tp + 4 * fn + fp)) AS fbeta,
       (fp + 10 * fn) / (tn + fp + fn + tp) AS custom_cost
FROM counts
