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
),
raw AS (
    SELECT * FROM batch
    UNION ALL SELECT * FROM earlier ANTI JOIN batch USING (table_name, id)
),
loads AS (
    SELECT
        table_name,
        mark,
        (SELECT count(*) FROM source WHERE table_name = t.table_name) AS source_rows,
        (SELECT count(*) FROM batch WHERE table_name = t.table_name) AS rows_extracted,
        (SELECT count(*) FROM batch ANTI JOIN earlier USING (table_name, id)
         WHERE table_name = t.table_name) AS inserted,
        (SELECT count(*) FROM batch SEMI JOIN earlier USING (table_name, id)
         WHERE table_name = t.table_name) AS updated,
        (SELECT count(*) FROM raw WHERE table_name = t.table_name) AS raw_rows,
        (SELECT coalesce(sum(amount), 0)::DECIMAL(20, 2) FROM raw
         WHERE table_name = t.table_name) AS amount_total,
        (SELECT m.rows_extracted FROM ingestion_metrics m
         WHERE m.table_name = t.table_name AND logged_at IS NOT NULL
         ORDER BY logged_at DESC, m.rows_extracted DESC NULLS LAST LIMIT 1) AS last_count
    FROM marks t
)
SELECT
    *,
    coalesce(
        abs(rows_extracted - last_count)::DOUBLE / nullif(last_count, 0) * 100.0::DOUBLE >= 30,
        false
    ) AS is_anomaly
FROM loads
