SELECT table_name, column_name,
       count(*) AS row_count,
       count(*) - count(text) AS missing_count,
       100 * (count(*) - count(text)) / count(*) AS missing_pct
FROM {{loan_cells}}
GROUP BY ALL
HAVING count(text) < count(*)
