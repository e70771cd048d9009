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
),
balances AS (
    SELECT
        *,
        (total_investido - total_divida_ativa)::DECIMAL(20, 2) AS saldo_liquido,
        CASE WHEN total_investido > 50000 THEN 'Alta Renda' ELSE 'Varejo' END AS segmento_cliente
    FROM kpi
)
SELECT
    segmento_cliente,
    count(*) AS customers,
    sum(total_investido)::DECIMAL(20, 2) AS total_investido,
    sum(total_divida_ativa)::DECIMAL(20, 2) AS total_divida_ativa,
    sum(gastos_totais_cartao)::DECIMAL(20, 2) AS gastos_totais_cartao,
    count(*) FILTER (saldo_liquido < 0) AS negative_customers,
    list(saldo_liquido ORDER BY saldo_liquido)[(count(*) + 1) // 2] AS median_saldo
FROM balances
GROUP BY segmento_cliente
