WITH activity AS (
    SELECT 'loans' AS table_name, id, user_id, amount, status AS label, created_at AS ts FROM loans
    UNION ALL
    SELECT 'investments', id, user_id, amount, type, date_invested::TIMESTAMP FROM investments
    UNION ALL
    SELECT 'card_transactions', id, user_id, amount, category, transaction_date
    FROM card_transactions
)
SELECT
    u.id AS user_id,
    max(ts) AS last_activity,
    coalesce(sum(amount) FILTER (table_name = 'investments'), 0)::DECIMAL(20, 2)
        AS total_investido,
    coalesce(sum(amount) FILTER (table_name = 'loans' AND label = 'active'), 0)::DECIMAL(20, 2)
        AS total_divida_ativa
FROM users u LEFT JOIN activity a ON a.user_id = u.id
WHERE u.created_at < TIMESTAMP '2024-07-01'
GROUP BY u.id
HAVING count(*) FILTER (ts >= TIMESTAMP '2024-07-01') = 0
