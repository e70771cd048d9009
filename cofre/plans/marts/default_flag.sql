SELECT id AS loan_id, status, coalesce(status = 'defaulted', false) AS is_inadimplente
FROM loans
