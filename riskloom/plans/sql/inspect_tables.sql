SELECT table_name, column_name, kind,
       count(*) AS row_count,
       count(*) - count(text) AS missing_count,
       count(DISTINCT CASE WHEN number = 0 THEN '0' ELSE text END) AS distinct_count,
       avg(number) AS mean_value,
       stddev_samp(number) AS std_dev,
       min(number) AS min_value,
       quantile_cont(number, 0.25) AS q1,
       quantile_cont(number, 0.5) AS median_value,
       quantile_cont(number, 0.75) AS q3,
       max(number) AS max_value
FROM {{loan_cells}}
GROUP BY ALL
