WITH inputs AS (SELECT * EXCLUDE (target) FROM {{model_inputs}} WHERE target IS NOT NULL)
SELECT 'mean' AS strategy, sk_id_curr,
       coalesce(COLUMNS(* EXCLUDE (sk_id_curr)), avg(COLUMNS(* EXCLUDE (sk_id_curr))) OVER ()) AS '\0'
FROM inputs
UNION ALL
SELECT 'median', sk_id_curr, coalesce(COLUMNS(* EXCLUDE (sk_id_curr)), median(COLUMNS(* EXCLUDE (sk_id_curr))) OVER ())
FROM inputs
UNION ALL
SELECT 'most_frequent', sk_id_curr,
       coalesce(COLUMNS(* EXCLUDE (sk_id_curr))[2], (min(COLUMNS(* EXCLUDE (sk_id_curr))) OVER ())[2])
FROM (
    -- Each value behind its negated count, so that the lowest pair holds the smallest of the commonest values.
    SELECT sk_id_curr,
           [-count(COLUMNS(* EXCLUDE (sk_id_curr))) OVER (PARTITION BY COLUMNS(* EXCLUDE (sk_id_curr))),
            COLUMNS(* EXCLUDE (sk_id_curr))] AS '\0'
    FROM inputs
)
UNION ALL
SELECT 'constant', sk_id_curr, coalesce(COLUMNS(* EXCLUDE (sk_id_curr)), 0) FROM inputs
