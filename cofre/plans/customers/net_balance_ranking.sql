WITH kpi AS (
    SELECT
        u.id AS user_id,
        u.name AS nome_completo,
        (SELECT coalesce(sum(amount), 0)::DECIMAL(20, 2) FROM investments
         WHERE user_id = u.id) AS total_investido,
        (SELECT coalesce(sum(amount), 0)::DECIMAL(20, 2) FROM loans
         WHERE user_id = u.id AND status = 'active') AS total_divida_ativa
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
    user_id,
    saldo_liquido,
    segmento_cliente,
    row_number() OVER (ORDER BY saldo_liquido DESC, user_id) AS overall_rank,
    row_number() OVER (PARTITION BY segmento_cliente ORDER BY saldo_liquido DESC, user_id)
        AS segment_rank,
    ((overall_rank - 1) * 10 // count(*) OVER () + 1)::INT AS decile
FROM balances
