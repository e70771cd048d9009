WITH source AS (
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
)
SELECT
    table_name,
    id,
    CASE WHEN e.id IS NULL THEN 'insert' WHEN s.id IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    CASE WHEN change_type = 'update' THEN array_to_string(
        list_filter(column_names, lambda name, i: s.content[i] IS DISTINCT FROM e.content[i]), ','
    ) END AS changed_columns
FROM source s FULL JOIN earlier e USING (table_name, id)
JOIN (VALUES
    ('users', ['name', 'email', 'created_at']),
    ('loans', ['user_id', 'amount', 'status', 'interest_rate', 'created_at']),
    ('investments', ['user_id', 'type', 'amount', 'date_invested']),
    ('card_transactions', ['user_id', 'amount', 'category', 'transaction_date'])
) layouts (table_name, column_names) USING (table_name)
WHERE s.content IS DISTINCT FROM e.content
