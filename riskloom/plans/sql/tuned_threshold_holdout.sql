SELECT best.run_id, best_pct / 100 AS threshold, train_cost,
       coalesce(tuned.tn, 0) AS tn, coalesce(tuned.fp, 0) AS fp,
       coalesce(tuned.fn, 0) AS fn, coalesce(tuned.tp, 0) AS tp,
       tuned.custom_cost AS test_cost, untuned.custom_cost AS untuned_test_cost
FROM {{cheapest_thresholds}} best
LEFT JOIN {{threshold_sweep}} tuned
    ON tuned.run_id = best.run_id AND tuned.data_split = 'test' AND tuned.threshold_pct = best_pct
LEFT JOIN {{confusion_costs}} untuned ON untuned.run_id = best.run_id AND untuned.data_split = 'test'
