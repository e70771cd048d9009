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
merged AS (
    SELECT
        table_name,
        s.id IS NOT NULL AS in_source,
        e.id IS NOT NULL AS in_raw,
        CASE WHEN in_source THEN s.ts ELSE e.ts END AS ts,
        CASE WHEN in_source THEN s.amount ELSE e.amount END AS amount
    FROM source s FULL JOIN earlier e USING (table_name, id)
)
SELECT
    table_name,
    count(*) FILTER (in_source AND NOT in_raw) AS inserted,
    count(*) FILTER (in_source AND in_raw) AS updated,
    count(*) FILTER (NOT in_source) AS kept,
    count(in_source) AS raw_rows,
    count(in_source) - count(ts) AS null_times,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS amount_total
FROM names LEFT JOIN merged USING (table_name)
GROUP BY ALL
