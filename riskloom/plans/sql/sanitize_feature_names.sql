WITH named AS (
    SELECT DISTINCT table_name, column_name, text AS category,
           column_name || '_' || regexp_replace(text, '[^\pL\pN_]', '_', 'g') AS safe_name
    FROM {{loan_cells}}
    WHERE kind = 'text' AND text IS NOT NULL
)
SELECT *, count(*) OVER (PARTITION BY table_name, lower(safe_name)) > 1 AS collides FROM named
