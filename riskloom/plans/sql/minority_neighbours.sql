WITH filled AS (
    SELECT sk_id_curr, COLUMNS(* EXCLUDE (strategy, sk_id_curr)) AS 'x_\0'
    FROM {{impute_missing}} WHERE strategy = 'median'
), scaled AS (
    SELECT sk_id_curr,
           coalesce((COLUMNS('^x_.*') - avg(COLUMNS('^x_.*')) OVER ())
               / nullif(stddev_pop(COLUMNS('^x_.*')) OVER (), 0), 0)
               AS '\0'
    FROM filled
), minority AS MATERIALIZED (
    SELECT sk_id_curr, [*COLUMNS('^x_.*')] AS vector
    FROM scaled JOIN application_train USING (sk_id_curr)
    WHERE target = (SELECT target FROM application_train GROUP BY target ORDER BY count(*), target DESC LIMIT 1)
), pairs AS (
    SELECT own.sk_id_curr, other.sk_id_curr AS neighbour_id, list_distance(own.vector, other.vector) AS distance
    FROM minority own JOIN minority other ON own.sk_id_curr != other.sk_id_curr
)
SELECT sk_id_curr,
       (row_number() OVER (PARTITION BY sk_id_curr ORDER BY round(distance, 9), neighbour_id))::INT AS neighbour_rank,
       neighbour_id, distance
FROM pairs
QUALIFY neighbour_rank <= 5
