WITH latest AS (
    SELECT id, user_id, amount, status, interest_rate, created_at
    FROM loan_feed
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY feed_seq DESC) = 1
),
book AS (
    SELECT * FROM latest UNION ALL SELECT * FROM loans ANTI JOIN latest USING (id)
)
SELECT
    l.id AS loan_id,
    l.user_id,
    u.name AS nome_completo,
    l.amount AS valor_emprestimo,
    l.interest_rate AS taxa_juros,
    l.status,
    coalesce(l.status = 'defaulted', false) AS is_inadimplente,
    l.created_at AS data_solicitacao
FROM book l LEFT JOIN users u ON u.id = l.user_id
