SELECT
    l.id AS loan_id,
    l.user_id,
    u.name AS nome_completo,
    l.amount AS valor_emprestimo,
    l.interest_rate AS taxa_juros,
    l.status,
    coalesce(l.status = 'defaulted', false) AS is_inadimplente,
    l.created_at AS data_solicitacao
FROM loans l LEFT JOIN users u ON u.id = l.user_id
