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
    a.id,
    user_id,
    amount,
    CASE
        WHEN user_id IS NULL THEN 'null_user'
        WHEN u.id IS NULL THEN 'unknown_user'
        WHEN ts::DATE < u.created_at::DATE THEN 'before_signup'
    END AS reason
FROM activity a LEFT JOIN users u ON u.id = a.user_id
WHERE reason IS NOT NULL
