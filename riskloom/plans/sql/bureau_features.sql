WITH credits AS (
    SELECT sk_id_curr,
           unnest(['all', 'state ' || credit_active]) AS segment,
           [x FOR x IN [COLUMNS('^(days_.*|amt_.*|cnt_.*|months_.*|credit_day_overdue)$')::DOUBLE]
            IF NOT isnan(x)][1] AS '\0'
    FROM bureau LEFT JOIN {{credit_months}} USING (sk_id_bureau)
    WHERE sk_id_curr IS NOT NULL
), segments AS (
    SELECT sk_id_curr, segment,
           min(COLUMNS('^(days_credit|days_credit_enddate|months_balance_min)$')) AS '\0_min',
           max(COLUMNS('^(days_credit(_enddate)?|credit_day_overdue|amt_credit_sum(_debt)?|amt_annuity)$')) AS '\0_max',
           max(months_balance_max) AS months_balance_max_max,
           avg(COLUMNS('^(days_credit.*|credit_day_overdue|amt_.*|months_balance_size)$')) AS '\0_mean',
           coalesce(sum(COLUMNS('^(amt_credit_sum(_debt|_limit)?|cnt_credit_prolong|months_balance_size)$')), 0)
               AS '\0_sum',
           var_samp(days_credit) AS days_credit_var
    FROM credits
    GROUP BY sk_id_curr, segment
)
SELECT *
FROM (SELECT sk_id_curr, COLUMNS('.*_(min|max|mean|sum|var)$') AS 'buro_\0' FROM segments WHERE segment = 'all')
LEFT JOIN (SELECT sk_id_curr, COLUMNS('.*_(min|max|mean|sum|var)$') AS 'active_\0' FROM segments
           WHERE segment = 'state Active') USING (sk_id_curr)
LEFT JOIN (SELECT sk_id_curr, COLUMNS('.*_(min|max|mean|sum|var)$') AS 'closed_\0' FROM segments
           WHERE segment = 'state Closed') USING (sk_id_curr)
