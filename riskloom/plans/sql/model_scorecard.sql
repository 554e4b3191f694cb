SELECT run_id, data_split,
       (tp + tn) / n AS accuracy,
       if(both_classes, (r + tn / (tn + fp)) / 2, NULL) AS roc_auc,
       p AS "precision",
       r AS recall,
       if(both_classes, if(tp + fp = 0, (1 + q) / 2, r * (1 + p) / 2 + (1 - r) * (p + q) / 2), NULL) AS aucpr,
       if(tp = 0, 0, 5 * tp / (5 * tp + 4 * fn + fp)) AS fbeta,
       custom_cost
FROM (SELECT *, tn + fp + fn + tp AS n, if(tp = 0, 0, tp / (tp + fp)) AS p, if(tp = 0, 0, tp / (tp + fn)) AS r,
             (tp + fn) / n AS q, tp + fn > 0 AND tn + fp > 0 AS both_classes
      FROM {{confusion_costs}})
