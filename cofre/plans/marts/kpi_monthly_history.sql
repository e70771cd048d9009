WITH activity AS (
    SELECT 'loans' AS table_name, id, user_id, amount, status AS label, created_at AS ts FROM loans
    UNION ALL
    SELECT 'investments', id, user_id, amount, type, date_invested::TIMESTAMP FROM investments
    UNION ALL
    SELECT 'card_transactions', id, user_id, amount, category, transaction_date
    FROM card_transactions
),
months AS (
    SELECT id AS user_id, created_at, make_date(2024, unnest(range(1, 13)), 1) AS month_start
    FROM users
)
SELECT
    m.user_id,
    month_start,
    coalesce(sum(amount) FILTER (table_name = 'investments'), 0)::DECIMAL(20, 2)
        AS total_investido,
    coalesce(sum(amount) FILTER (table_name = 'loans'), 0)::DECIMAL(20, 2) AS total_emprestado,
    coalesce(sum(amount) FILTER (table_name = 'card_transactions'), 0)::DECIMAL(20, 2)
        AS gastos_totais_cartao,
    CASE WHEN total_investido > 50000 THEN 'Alta Renda' ELSE 'Varejo' END AS segmento_cliente
FROM months m LEFT JOIN activity a ON a.user_id = m.user_id AND ts < month_start + INTERVAL 1 MONTH
WHERE created_at IS NULL OR created_at < month_start + INTERVAL 1 MONTH
GROUP BY m.user_id, month_start
