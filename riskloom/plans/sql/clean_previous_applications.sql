SELECT sk_id_prev, sk_id_curr,
       nullif([x FOR x IN [COLUMNS('^days_(first|last|termination).*')] IF NOT isnan(x)][1], 365243) AS '\0',
       nullif(amt_application / amt_credit, 'NaN'::DOUBLE) AS app_credit_perc
FROM previous_application
