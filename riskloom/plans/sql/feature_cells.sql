-- Every value of the wide table, the label included.
SELECT *
FROM (SELECT sk_id_curr, COLUMNS(* EXCLUDE (sk_id_curr))::DOUBLE AS '\0' FROM {{feature_matrix}})
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (sk_id_curr))))
