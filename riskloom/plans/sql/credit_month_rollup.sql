SELECT * FROM (SELECT sk_id_bureau, sk_id_curr FROM bureau) LEFT JOIN {{credit_months}} USING (sk_id_bureau)
