WITH gaps AS (
    SELECT table_name,
           [field[1] FOR field IN fields IF field[3] IS NULL OR (field[2] = 'DOUBLE' AND field[3] LIKE '%nan')] AS names
    FROM {{loan_rows}}
)
SELECT table_name, coalesce(array_to_string(names, ','), '') AS pattern, len(names)::INT AS missing_columns,
       count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share
FROM gaps
GROUP BY table_name, names
