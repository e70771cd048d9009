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
    WHERE mark IS NULL OR ts > mark - INTERVAL 7 DAY
),
raw AS (
    SELECT * FROM batch
    UNION ALL SELECT * FROM earlier ANTI JOIN batch USING (table_name, id)
)
SELECT
    table_name,
    mark - INTERVAL 7 DAY AS cutoff,
    (SELECT count(*) FROM batch WHERE table_name = t.table_name) AS rows_extracted,
    (SELECT count(*) FROM batch ANTI JOIN earlier USING (table_name, id)
     WHERE table_name = t.table_name) AS inserted,
    (SELECT count(*) FROM batch b JOIN earlier e USING (table_name, id)
     WHERE table_name = t.table_name AND b.content IS DISTINCT FROM e.content) AS changed,
    (SELECT count(*) FROM raw WHERE table_name = t.table_name) AS raw_rows,
    (SELECT count(*) FROM source ANTI JOIN raw USING (table_name, id)
     WHERE table_name = t.table_name) AS still_missing,
    (SELECT coalesce(sum(amount), 0)::DECIMAL(20, 2) FROM raw
     WHERE table_name = t.table_name) AS amount_total
FROM marks t
