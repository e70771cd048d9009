WITH names AS (
    SELECT unnest(['users', 'loans', 'investments', 'card_transactions']) AS table_name
),
source AS (
    SELECT 'users' AS table_name, id, created_at AS ts, NULL AS amount FROM users
    UNION ALL SELECT 'loans', id, created_at, amount FROM loans
    UNION ALL SELECT 'investments', id, date_invested::TIMESTAMP, amount FROM investments
    UNION ALL SELECT 'card_transactions', id, transaction_date, amount FROM card_transactions
)
SELECT
    table_name,
    count(id) AS rows_extracted,
    count(id) AS raw_rows,
    count(id) - count(ts) AS null_times,
    max(ts) AS max_ts,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS amount_total
FROM names LEFT JOIN source USING (table_name)
GROUP BY ALL
