WITH earlier AS (
    SELECT sk_id_curr, name_type_suite, name_yield_group,
           unnest(['all', 'state ' || name_contract_status]) AS segment,
           [x FOR x IN [COLUMNS('^(amt_.*|hour_.*|rate_.*|days_decision|cnt_payment)$')::DOUBLE] IF NOT isnan(x)][1]
               AS '\0',
           nullif(amt_application / amt_credit, 'NaN'::DOUBLE) AS app_credit_perc
    FROM previous_application
), segments AS (
    SELECT sk_id_curr, segment,
           min(COLUMNS('^(amt_.*|hour_.*|rate_.*|days_decision|app_credit_perc)$')) AS '\0_min',
           max(COLUMNS('^(amt_.*|hour_.*|rate_.*|days_decision|app_credit_perc)$')) AS '\0_max',
           nullif(avg(COLUMNS('^(amt_.*|hour_.*|rate_.*|days_decision|app_credit_perc|cnt_payment)$')), 'NaN'::DOUBLE)
               AS '\0_mean',
           coalesce(sum(cnt_payment), 0) AS cnt_payment_sum,
           CASE WHEN NOT bool_or(isinf(app_credit_perc))
                THEN var_samp(app_credit_perc) FILTER (isfinite(app_credit_perc)) END AS app_credit_perc_var,
           count(*) FILTER (name_type_suite = 'Unaccompanied') / count(*) AS unaccompanied,
           count(*) FILTER (name_yield_group = 'middle') / count(*) AS middle
    FROM earlier
    GROUP BY sk_id_curr, segment
)
SELECT *
FROM (SELECT sk_id_curr, COLUMNS('.*_(min|max|mean|sum|var)$') AS 'prev_\0',
             unaccompanied AS prev_name_type_suite_unaccompanied_mean, middle AS prev_name_yield_group_middle_mean
      FROM segments WHERE segment = 'all')
LEFT JOIN (SELECT sk_id_curr, COLUMNS('.*_(min|max|mean|sum|var)$') AS 'approved_\0' FROM segments
           WHERE segment = 'state Approved') USING (sk_id_curr)
LEFT JOIN (SELECT sk_id_curr, COLUMNS('.*_(min|max|mean|sum|var)$') AS 'refused_\0' FROM segments
           WHERE segment = 'state Refused') USING (sk_id_curr)
