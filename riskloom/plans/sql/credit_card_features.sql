WITH months AS (
    SELECT sk_id_curr,
           [x FOR x IN [COLUMNS('^(months_balance|amt_.*|cnt_.*|sk_dpd.*)$')::DOUBLE] IF NOT isnan(x)][1] AS 'cc_\0',
           (name_contract_status IS NOT DISTINCT FROM 'Active')::DOUBLE AS cc_name_contract_status_active
    FROM credit_card_balance
    WHERE sk_id_curr IS NOT NULL
)
SELECT sk_id_curr,
       min(COLUMNS('^cc_.*')) AS '\0_min',
       max(COLUMNS('^cc_.*')) AS '\0_max',
       avg(COLUMNS('^cc_.*')) AS '\0_mean',
       coalesce(sum(COLUMNS('^cc_.*')), 0) AS '\0_sum',
       var_samp(COLUMNS('^cc_.*')) AS '\0_var',
       count(*) AS cc_count
FROM months
GROUP BY sk_id_curr
