WITH inputs AS (
    SELECT sk_id_curr, target IS NOT NULL AS labelled, COLUMNS(* EXCLUDE (sk_id_curr, target)) AS 'x_\0'
    FROM {{model_inputs}}
)
SELECT sk_id_curr, labelled,
       (COLUMNS('^x_(.*)') - avg(if(labelled, COLUMNS('^x_(.*)'), NULL)) OVER ())
           / coalesce(nullif(stddev_pop(if(labelled, COLUMNS('^x_(.*)'), NULL)) OVER (), 0), 1) AS '\1'
FROM inputs
