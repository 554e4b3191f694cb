-- Every row of the loan tables as a list of [column name, type, value as text].
SELECT 'application_train' AS table_name, [*COLUMNS(*)] AS fields
FROM (SELECT [alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM application_train)
UNION ALL
SELECT 'application_test', [*COLUMNS(*)]
FROM (SELECT [alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM application_test)
UNION ALL
SELECT 'bureau', [*COLUMNS(*)]
FROM (SELECT [alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM bureau)
UNION ALL
SELECT 'bureau_balance', [*COLUMNS(*)]
FROM (SELECT [alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM bureau_balance)
UNION ALL
SELECT 'previous_application', [*COLUMNS(*)]
FROM (SELECT [alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM previous_application)
UNION ALL
SELECT 'pos_cash_balance', [*COLUMNS(*)]
FROM (SELECT [alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM pos_cash_balance)
UNION ALL
SELECT 'installments_payments', [*COLUMNS(*)]
FROM (SELECT [alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM installments_payments)
UNION ALL
SELECT 'credit_card_balance', [*COLUMNS(*)]
FROM (SELECT [alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM credit_card_balance)
