WITH kpi_before AS (
    SELECT
        u.id AS user_id,
        u.name AS nome_completo,
        (SELECT coalesce(sum(amount), 0)::DECIMAL(20, 2) FROM investments_prior
         WHERE user_id = u.id) AS total_investido,
        (SELECT coalesce(sum(amount), 0)::DECIMAL(20, 2) FROM loans_prior
         WHERE user_id = u.id AND status = 'active') AS total_divida_ativa,
        (SELECT coalesce(sum(amount), 0)::DECIMAL(20, 2) FROM card_transactions_prior
         WHERE user_id = u.id) AS gastos_totais_cartao
    FROM users_prior u
),
kpi_after AS (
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
SELECT
    user_id,
    CASE WHEN user_id IN (SELECT user_id FROM kpi_before) THEN 'update' ELSE 'insert' END
        AS change_type,
    * EXCLUDE (user_id)
FROM (SELECT * FROM kpi_after EXCEPT SELECT * FROM kpi_before)
UNION ALL
SELECT user_id, 'delete', * EXCLUDE (user_id) FROM kpi_before ANTI JOIN kpi_after USING (user_id)
