WITH kpi AS (
    SELECT
        u.id AS user_id,
        u.name AS nome_completo,
        (SELECT coalesce(sum(amount), 0)::DECIMAL(20, 2) FROM investments
         WHERE user_id = u.id) AS total_investido,
        (SELECT coalesce(sum(amount), 0)::DECIMAL(20, 2) FROM loans
         WHERE user_id = u.id AND status = 'active') AS total_divida_ativa,
        (SELECT coalesce(sum(amount), 0)::DECIMAL(20, 2) FROM card_transactions
         WHERE user_id = u.id) AS gastos_totais_cartao
    FROM users u
)
SELECT * FROM kpi
