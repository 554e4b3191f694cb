SELECT table_name, column_name,
       (row_number() OVER (PARTITION BY table_name, column_name ORDER BY min(row_id), text NULLS LAST))::INT
           AS sample_position,
       text AS category,
       min(row_id) AS first_id
FROM {{loan_cells}}
WHERE kind = 'text'
GROUP BY table_name, column_name, text
QUALIFY sample_position <= 5
