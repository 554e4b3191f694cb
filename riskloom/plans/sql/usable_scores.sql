SELECT * FROM model_scores WHERE target IN (0, 1) AND NOT isnan(probability)
