SELECT *,
       (probability >= threshold)::INT AS predicted_class,
       ['Accepted', 'Rejected'][predicted_class + 1] AS prediction
FROM (SELECT run_id, sk_id_curr, data_split, if(isnan(probability), NULL, probability) AS probability FROM model_scores)
LEFT JOIN {{logged_thresholds}} USING (run_id)
