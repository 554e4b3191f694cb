WITH answers AS (
    SELECT sk_id_curr, column_name, text FROM {{loan_cells}} WHERE kind = 'text' AND table_name LIKE 'application%'
), vocabulary AS (
    SELECT *,
           count(*) OVER (PARTITION BY column_name) <= 2 AS coded,
           count(text) OVER (PARTITION BY column_name) AS indicators,
           row_number() OVER (PARTITION BY column_name ORDER BY text NULLS LAST) - 1 AS code
    FROM (SELECT DISTINCT column_name, text FROM answers)
)
SELECT sk_id_curr, a.column_name,
       if(coded, 'label', 'one_hot') AS method,
       if(coded, 1, indicators)::INT AS encoded_width,
       if(coded, a.column_name, a.column_name || '_' || a.text) AS encoded_name,
       if(coded, code, (a.text IS NOT NULL)::INT)::INT AS encoded_value
FROM answers a JOIN vocabulary v ON a.column_name = v.column_name AND a.text IS NOT DISTINCT FROM v.text
