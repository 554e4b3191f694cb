SELECT table_name,
       count(*) AS row_count,
       count(DISTINCT [
           if(field[2] = 'DOUBLE', (nullif(try_cast(field[3] AS DOUBLE), 'NaN'::DOUBLE) + 0)::VARCHAR, field[3])
           FOR field IN fields]) AS distinct_count,
       row_count - distinct_count AS duplicate_count
FROM {{loan_rows}}
GROUP BY table_name
