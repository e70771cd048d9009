WITH names AS (
    SELECT unnest(['users', 'loans', 'investments', 'card_transactions']) AS table_name
),
source AS (
    SELECT 'users' AS table_name, id, created_at AS ts, NULL::DECIMAL(10, 2) AS amount,
        [name, email, created_at::VARCHAR] AS content
    FROM users
    UNION ALL
    SELECT 'loans', id, created_at, amount,
        [user_id::VARCHAR, amount::VARCHAR, status, interest_rate::VARCHAR, created_at::VARCHAR]
    FROM loans
    UNION ALL
    SELECT 'investments', id, date_invested::TIMESTAMP, amount,
        [user_id::VARCHAR, type, amount::VARCHAR, date_invested::VARCHAR]
    FROM investments
    UNION ALL
    SELECT 'card_transactions', id, transaction_date, amount,
        [user_id::VARCHAR, amount::VARCHAR, category, transaction_date::VARCHAR]
    FROM card_transactions
),
earlier AS (
    SELECT 'users' AS table_name, id, created_at AS ts, NULL::DECIMAL(10, 2) AS amount,
        [name, email, created_at::VARCHAR] AS content
    FROM users_prior
    UNION ALL
    SELECT 'loans', id, created_at, amount,
        [user_id::VARCHAR, amount::VARCHAR, status, interest_rate::VARCHAR, created_at::VARCHAR]
    FROM loans_prior
    UNION ALL
    SELECT 'investments', id, date_invested::TIMESTAMP, amount,
        [user_id::VARCHAR, type, amount::VARCHAR, date_invested::VARCHAR]
    FROM investments_prior
    UNION ALL
    SELECT 'card_transactions', id, transaction_date, amount,
        [user_id::VARCHAR, amount::VARCHAR, category, transaction_date::VARCHAR]
    FROM card_transactions_prior
),
marks AS (
    SELECT table_name, max(ts) AS mark FROM names LEFT JOIN earlier USING (table_name) GROUP BY ALL
),
batch AS (
    SELECT source.* FROM source JOIN marks USING (table_name)
    WHERE mark IS NULL OR ts > mark
),
raw AS (
    SELECT * FROM batch
    UNION ALL SELECT * FROM earlier ANTI JOIN batch USING (table_name, id)
)
SELECT
    table_name,
    id,
    CASE
        WHEN s.id IS NULL THEN 'deleted'
        WHEN r.id IS NOT NULL THEN 'stale'
        WHEN s.ts IS NULL THEN 'undated'
        WHEN s.ts = mark THEN 'at_mark'
        ELSE 'late'
    END AS problem,
    (coalesce(s.amount, 0) - coalesce(r.amount, 0))::DECIMAL(20, 2) AS amount_gap
FROM source s FULL JOIN raw r USING (table_name, id) JOIN marks USING (table_name)
WHERE s.content IS DISTINCT FROM r.content
