WITH tests (model, column_name, check_name, failures) AS (
    SELECT 'stg_users', 'user_id', 'unique', count(*)
    FROM (SELECT id FROM users GROUP BY id HAVING count(id) > 1)
    UNION ALL SELECT 'stg_users', 'user_id', 'not_null', count(*) FROM users WHERE id IS NULL
    UNION ALL SELECT 'stg_users', 'email', 'unique', count(*)
    FROM (SELECT email FROM users GROUP BY email HAVING count(email) > 1)
    UNION ALL SELECT 'stg_users', 'email', 'not_null', count(*) FROM users WHERE email IS NULL
    UNION ALL SELECT 'stg_loans', 'loan_id', 'unique', count(*)
    FROM (SELECT id FROM loans GROUP BY id HAVING count(id) > 1)
    UNION ALL SELECT 'stg_loans', 'loan_id', 'not_null', count(*) FROM loans WHERE id IS NULL
    UNION ALL SELECT 'stg_loans', 'valor_emprestimo', 'not_null', count(*)
    FROM loans WHERE amount IS NULL
    UNION ALL SELECT 'stg_loans', 'valor_emprestimo', 'accepted_range', count(*)
    FROM loans WHERE amount < 0 OR amount > 1000000
    UNION ALL SELECT 'stg_loans', 'valor_emprestimo', 'positive', count(*)
    FROM loans WHERE amount <= 0
)
SELECT *, failures = 0 AS passed FROM tests
