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
    label AS spelling,
    first_value(label) OVER (
        PARTITION BY table_name, lower(trim(label, ' ')) ORDER BY count(*) DESC, label
    ) AS usual_spelling,
    count(*) AS row_count,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS amount_total
FROM activity
WHERE label IS NOT NULL
GROUP BY table_name, label
QUALIFY spelling <> usual_spelling
