WITH activity AS (
    SELECT 'loans' AS table_name, id, user_id, amount, status AS label, created_at AS ts FROM loans
    UNION ALL
    SELECT 'investments', id, user_id, amount, type, date_invested::TIMESTAMP FROM investments
    UNION ALL
    SELECT 'card_transactions', id, user_id, amount, category, transaction_date
    FROM card_transactions
)
SELECT
    measure,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS source_total,
    coalesce(sum(amount) FILTER (u.id IS NOT NULL), 0)::DECIMAL(20, 2) AS mart_total,
    coalesce(sum(amount) FILTER (user_id IS NULL), 0)::DECIMAL(20, 2) AS null_user_total,
    coalesce(sum(amount) FILTER (user_id IS NOT NULL AND u.id IS NULL), 0)::DECIMAL(20, 2)
        AS unknown_user_total,
    count(a.id) - count(u.id) AS dropped_rows
FROM (VALUES
    ('investments', 'total_investido'),
    ('loans', 'total_divida_ativa'),
    ('card_transactions', 'gastos_totais_cartao')
) m (table_name, measure)
LEFT JOIN activity a
    ON a.table_name = m.table_name AND (a.table_name <> 'loans' OR label = 'active')
LEFT JOIN users u ON u.id = a.user_id
GROUP BY measure
