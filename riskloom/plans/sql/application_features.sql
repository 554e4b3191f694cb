WITH cleaned AS (
    SELECT inputs.* REPLACE (abs(inputs.days_birth) AS days_birth),
           (raw.days_employed IS NOT DISTINCT FROM 365243)::INT AS days_employed_anom
    FROM {{model_inputs}} inputs JOIN {{applications}} raw USING (sk_id_curr)
)
SELECT *,
       nullif(amt_credit / amt_income_total, 'NaN'::DOUBLE) AS credit_income_percent,
       nullif(amt_annuity / amt_income_total, 'NaN'::DOUBLE) AS annuity_income_percent,
       nullif(days_employed / days_birth, 'NaN'::DOUBLE) AS days_employed_percent,
       nullif(amt_income_total / cnt_fam_members, 'NaN'::DOUBLE) AS income_per_person,
       nullif(amt_annuity / amt_credit, 'NaN'::DOUBLE) AS payment_rate
FROM cleaned
