SELECT run_id, threshold_pct, threshold_pct - best_pct AS steps_from_best, tn, fp, fn, tp, custom_cost
FROM {{threshold_sweep}} JOIN {{cheapest_thresholds}} USING (run_id)
WHERE data_split = 'train' AND abs(threshold_pct - best_pct) <= 2
