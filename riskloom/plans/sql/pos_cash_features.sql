SELECT sk_id_curr,
       max(COLUMNS('^(months_balance|sk_dpd.*)$'))::DOUBLE AS 'pos_\0_max',
       avg(COLUMNS('^(months_balance|sk_dpd.*)$')) AS 'pos_\0_mean',
       count(*) AS pos_months_balance_size,
       count(*) FILTER (name_contract_status = 'Active') / count(*) AS pos_name_contract_status_active_mean,
       count(*) AS pos_count
FROM pos_cash_balance
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
