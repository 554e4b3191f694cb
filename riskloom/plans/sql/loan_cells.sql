-- Every value of the loan tables as text, and as a number where its column is numeric. NaN is null.
WITH cells AS (
    SELECT table_name,
           fields[1][3]::BIGINT AS row_id,
           list_filter(fields, lambda field: field[1] = 'sk_id_curr')[1][3]::BIGINT AS sk_id_curr,
           unnest(fields) AS field
    FROM {{loan_rows}}
)
SELECT table_name, row_id, sk_id_curr,
       field[1] AS column_name,
       if(field[2] = 'VARCHAR', 'text', 'numeric') AS kind,
       if(kind = 'numeric', nullif(try_cast(field[3] AS DOUBLE), 'NaN'::DOUBLE), NULL) AS number,
       if(kind = 'text' OR number IS NOT NULL, field[3], NULL) AS text
FROM cells
