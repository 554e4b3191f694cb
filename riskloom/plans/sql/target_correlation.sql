WITH encoded AS MATERIALIZED {{encode_categoricals}},
cells AS (
    SELECT sk_id_curr, feature, value
    FROM (SELECT * EXCLUDE (target, credit_income_percent, annuity_income_percent, days_employed_percent,
                            income_per_person, payment_rate)
          FROM {{application_features}})
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (sk_id_curr))))
    UNION ALL
    SELECT sk_id_curr, feature, if(encoded_name = feature, encoded_value, 0)
    FROM encoded
    JOIN (SELECT DISTINCT column_name, encoded_name AS feature FROM encoded WHERE encoded_name IS NOT NULL)
        USING (column_name)
)
SELECT feature, count(value) AS pair_count,
       CASE WHEN min(value) < max(value) AND count(DISTINCT target) FILTER (value IS NOT NULL) = 2
            THEN corr(value, target) END AS correlation
FROM cells JOIN application_train USING (sk_id_curr)
GROUP BY feature
