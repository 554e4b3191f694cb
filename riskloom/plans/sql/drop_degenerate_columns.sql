SELECT table_name, column_name,
       CASE WHEN distinct_count = 0 THEN 'empty'
            WHEN distinct_count = 1 AND missing_count = 0 THEN 'constant'
            ELSE 'kept' END AS outcome
FROM {{inspect_tables}}
