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
model_rows AS (
    SELECT 'stg_users' AS model, id AS user_id, NULL AS amount FROM users
    UNION ALL SELECT 'stg_loans', user_id, amount FROM loans
    UNION ALL SELECT 'stg_investments', user_id, amount FROM investments
    UNION ALL SELECT 'stg_cards', user_id, amount FROM card_transactions
    UNION ALL SELECT 'dim_clientes', id, NULL FROM users
    UNION ALL SELECT 'fact_credito', user_id, amount FROM loans
    UNION ALL SELECT 'kpi_performance_geral', user_id,
        total_investido + total_divida_ativa + gastos_totais_cartao FROM kpi
)
SELECT
    model,
    kind,
    count(m.model) AS row_count,
    count(DISTINCT user_id) AS user_count,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS amount_total
FROM (VALUES
    ('stg_users', 'view'), ('stg_loans', 'view'), ('stg_investments', 'view'),
    ('stg_cards', 'view'), ('dim_clientes', 'table'), ('fact_credito', 'table'),
    ('kpi_performance_geral', 'table')
) models (model, kind)
LEFT JOIN model_rows m USING (model)
GROUP BY ALL
