WITH counts AS (
    SELECT column_name, kind, number, if(kind = 'text', text, NULL) AS category, text IS NULL AS is_gap,
           count(*) FILTER (table_name = 'application_train') AS train,
           count(*) FILTER (table_name = 'application_test') AS test
    FROM {{loan_cells}}
    WHERE table_name LIKE 'application%' AND column_name NOT IN ('sk_id_curr', 'target')
    GROUP BY ALL
), differences AS (
    SELECT *,
           train / nullif(sum(train) OVER whole, 0) - test / nullif(sum(test) OVER whole, 0) AS here,
           sum(train) OVER so_far / nullif(sum(train) OVER whole, 0)
               - sum(test) OVER so_far / nullif(sum(test) OVER whole, 0) AS up_to_here
    FROM counts
    WINDOW whole AS (PARTITION BY column_name, is_gap), so_far AS (PARTITION BY column_name, is_gap ORDER BY number)
)
SELECT column_name, kind,
       sum(train * is_gap::INT) / sum(train) AS train_missing_share,
       sum(test * is_gap::INT) / sum(test) AS test_missing_share,
       if(kind = 'text', sum(abs(here)) FILTER (NOT is_gap) / 2, max(abs(up_to_here)) FILTER (NOT is_gap)) AS distance
FROM differences
GROUP BY column_name, kind
