SELECT row_number() OVER (
           ORDER BY sk_id_prev, sk_id_curr, num_instalment_version, num_instalment_number, days_instalment,
                    days_entry_payment, amt_instalment, amt_payment) AS row_position,
       * EXCLUDE (payment_perc, payment_diff, dpd, dbd)
FROM {{payment_behaviour}}
QUALIFY row_position <= 10000
