SELECT sk_id_curr,
       count(DISTINCT num_instalment_version) AS instal_num_instalment_version_nunique,
       min(amt_payment) AS instal_amt_payment_min,
       max(COLUMNS('^(dpd|dbd|payment_.*|amt_.*|days_entry_payment)$')) AS 'instal_\0_max',
       nullif(avg(COLUMNS('^(dpd|dbd|payment_.*|amt_.*|days_entry_payment)$')), 'NaN'::DOUBLE) AS 'instal_\0_mean',
       nullif(coalesce(sum(COLUMNS('^(dpd|dbd|payment_.*|amt_.*|days_entry_payment)$')), 0), 'NaN'::DOUBLE)
           AS 'instal_\0_sum',
       CASE WHEN NOT bool_or(isinf(payment_perc)) THEN var_samp(payment_perc) FILTER (isfinite(payment_perc)) END
           AS instal_payment_perc_var,
       var_samp(payment_diff) AS instal_payment_diff_var,
       count(*) AS instal_count
FROM {{payment_behaviour}}
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
