WITH well_filled AS (SELECT feature FROM {{drop_sparse_columns}} WHERE kept)
SELECT *
FROM {{correlation_matrix}}
WHERE abs(correlation) > 0.7 AND feature_1 IN (FROM well_filled) AND feature_2 IN (FROM well_filled)
