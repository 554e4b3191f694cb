WITH payments AS (
    SELECT COLUMNS('^(sk|num)_.*'), [x FOR x IN [COLUMNS('^(days|amt)_.*')] IF NOT isnan(x)][1] AS '\0'
    FROM installments_payments
)
SELECT *,
       nullif(amt_payment / amt_instalment, 'NaN'::DOUBLE) AS payment_perc,
       amt_instalment - amt_payment AS payment_diff,
       greatest(days_entry_payment - days_instalment, 0) AS dpd,
       greatest(days_instalment - days_entry_payment, 0) AS dbd
FROM payments
