SELECT sk_id_bureau,
       min(months_balance) AS months_balance_min,
       max(months_balance) AS months_balance_max,
       count(*) AS months_balance_size,
       count(*) FILTER (status = '0') / count(*) AS status_0_mean,
       count(*) FILTER (status = '1') / count(*) AS status_1_mean,
       count(*) FILTER (status = '2') / count(*) AS status_2_mean,
       count(*) FILTER (status = '3') / count(*) AS status_3_mean,
       count(*) FILTER (status = '4') / count(*) AS status_4_mean,
       count(*) FILTER (status = '5') / count(*) AS status_5_mean,
       count(*) FILTER (status = 'C') / count(*) AS status_c_mean,
       count(*) FILTER (status = 'X') / count(*) AS status_x_mean
FROM bureau_balance
GROUP BY sk_id_bureau
