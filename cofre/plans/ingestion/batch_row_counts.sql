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
batch AS (
    SELECT source.* FROM source JOIN marks USING (table_name)
    WHERE mark IS NULL OR ts > mark
)
SELECT
    table_name,
    (SELECT count(*) FROM source WHERE table_name = t.table_name) AS source_rows,
    (SELECT count(*) FROM batch WHERE table_name = t.table_name) AS rows_extracted
FROM names t
