SELECT table_name, sk_id_curr, column_name, text AS category, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name, sk_id_curr, column_name) AS share
FROM {{loan_cells}}
WHERE kind = 'text' AND sk_id_curr IS NOT NULL AND table_name NOT LIKE 'application%'
GROUP BY table_name, sk_id_curr, column_name, text
QUALIFY text IS NOT NULL
