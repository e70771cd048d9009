WITH names AS (
    SELECT unnest(['users', 'loans', 'investments', 'card_transactions']) AS table_name
),
source AS (
    SELECT 'users' AS table_name, id, created_at AS ts, NULL AS amount FROM users
    UNION ALL SELECT 'loans', id, created_at, amount FROM loans
    UNION ALL SELECT 'investments', id, date_invested::TIMESTAMP, amount FROM investments
    UNION ALL SELECT 'card_transactions', id, transaction_date, amount FROM card_transactions
),
earlier AS (
    SELECT 'users' AS table_name, id, created_at AS ts, NULL AS amount FROM users_prior
    UNION ALL SELECT 'loans', id, created_at, amount FROM loans_prior
    UNION ALL SELECT 'investments', id, date_invested::TIMESTAMP, amount FROM investments_prior
    UNION ALL SELECT 'card_transactions', id, transaction_date, amount FROM card_transactions_prior
),
marks AS (
    SELECT table_name, max(ts) AS mark FROM names LEFT JOIN earlier USING (table_name) GROUP BY ALL
),
late AS (
    SELECT
        table_name,
        ((epoch_us(mark) - epoch_us(ts)) // 86400000000 + 1)::INT AS lookback_days,
        count(*) AS late_rows
    FROM source ANTI JOIN earlier USING (table_name, id) JOIN marks USING (table_name)
    WHERE ts <= mark
    GROUP BY ALL
)
SELECT
    *,
    sum(late_rows) OVER (PARTITION BY table_name ORDER BY lookback_days)::BIGINT AS recovered_rows,
    recovered_rows / sum(late_rows) OVER (PARTITION BY table_name) AS recovered_share
FROM late
