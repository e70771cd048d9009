SELECT
    id AS loan_id,
    user_id,
    amount AS valor_emprestimo,
    status,
    interest_rate AS taxa_juros,
    created_at AS data_solicitacao
FROM loans
WHERE status = 'active'
