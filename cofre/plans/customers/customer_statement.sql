WITH activity AS (
    SELECT 'loans' AS table_name, id, user_id, amount, status AS label, created_at AS ts FROM loans
    UNION ALL
    SELECT 'investments', id, user_id, amount, type, date_invested::TIMESTAMP FROM investments
    UNION ALL
    SELECT 'card_transactions', id, user_id, amount, category, transaction_date
    FROM card_transactions
)
SELECT
    table_name,
    id,
    user_id,
    row_number() OVER lines AS line_no,
    ts AS event_time,
    amount,
    coalesce(
        sum(CASE table_name WHEN 'investments' THEN amount WHEN 'loans' THEN -amount END)
            OVER lines,
        0
    )::DECIMAL(20, 2) AS saldo_liquido,
    coalesce(sum(amount) FILTER (table_name = 'card_transactions') OVER lines, 0)::DECIMAL(20, 2)
        AS gastos_cartao
FROM activity
WHERE user_id IN (SELECT id FROM users) AND (table_name <> 'loans' OR label = 'active')
WINDOW lines AS (PARTITION BY user_id ORDER BY ts NULLS FIRST, table_name, id)
