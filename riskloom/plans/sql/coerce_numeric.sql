SELECT sk_id_bureau,
       months_balance::DOUBLE AS months_balance,
       CASE WHEN regexp_full_match(trim(status, ' '), '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)')
            THEN try_cast(trim(status, ' ') AS DOUBLE) END AS status
FROM bureau_balance
