WITH stored (table_name, user_id, amount) AS (
    SELECT unnest(['users', 'dim_clientes']), id, NULL::DECIMAL(20, 2) FROM users_prior
    UNION ALL SELECT unnest(['loans', 'fact_credito']), user_id, amount FROM loans_prior
    UNION ALL SELECT 'investments', user_id, amount FROM investments_prior
    UNION ALL SELECT 'card_transactions', user_id, amount FROM card_transactions_prior
    UNION ALL SELECT 'kpi_performance_geral', u.id,
        (SELECT coalesce(sum(amount), 0) FROM investments_prior WHERE user_id = u.id)
        + (SELECT coalesce(sum(amount), 0) FROM loans_prior
           WHERE user_id = u.id AND status = 'active')
        + (SELECT coalesce(sum(amount), 0) FROM card_transactions_prior WHERE user_id = u.id)
    FROM users_prior u
),
marked AS (
    SELECT stored.*, id IS NOT NULL AS erased
    FROM stored LEFT JOIN (SELECT id FROM users_prior EXCEPT SELECT id FROM users) ON id = user_id
)
SELECT
    table_name,
    count(*) FILTER (erased AND deletes) AS deleted,
    count(*) FILTER (erased AND NOT deletes) AS unlinked,
    count(erased) - deleted AS row_count,
    count(DISTINCT user_id) FILTER (NOT erased) AS user_count,
    coalesce(sum(amount) FILTER (NOT (erased AND deletes)), 0)::DECIMAL(20, 2) AS amount_total
FROM (VALUES
    ('users', true), ('dim_clientes', true), ('kpi_performance_geral', true), ('loans', false),
    ('investments', false), ('card_transactions', false), ('fact_credito', false)
) tables (table_name, deletes)
LEFT JOIN marked USING (table_name)
GROUP BY table_name
