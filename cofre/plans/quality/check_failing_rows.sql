SELECT 'stg_users' AS model, 'email' AS column_name, 'not_null' AS check_name, id AS record_id,
    NULL::DECIMAL(10, 2) AS amount
FROM users WHERE email IS NULL
UNION ALL
SELECT 'stg_loans', 'valor_emprestimo', 'not_null', id, amount FROM loans WHERE amount IS NULL
UNION ALL
SELECT 'stg_loans', 'valor_emprestimo', 'accepted_range', id, amount
FROM loans WHERE amount < 0 OR amount > 1000000
UNION ALL
SELECT 'stg_loans', 'valor_emprestimo', 'positive', id, amount FROM loans WHERE amount <= 0
