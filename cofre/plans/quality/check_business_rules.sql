SELECT id AS loan_id, user_id, amount, status
FROM loans
WHERE status NOT IN ('active', 'paid', 'defaulted')
