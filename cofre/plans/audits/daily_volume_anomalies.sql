WITH source AS (
    SELECT 'users' AS table_name, id, created_at AS ts, NULL AS amount FROM users
    UNION ALL SELECT 'loans', id, created_at, amount FROM loans
    UNION ALL SELECT 'investments', id, date_invested::TIMESTAMP, amount FROM investments
    UNION ALL SELECT 'card_transactions', id, transaction_date, amount FROM card_transactions
),
runs AS (
    SELECT table_name, ts::DATE + (ts::TIME > TIME '05:00:00')::INT AS run_date, count(*) AS n
    FROM source
    WHERE ts IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT
        table_name,
        unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date
    FROM runs
    GROUP BY table_name
)
SELECT
    table_name,
    run_date,
    coalesce(n, 0) AS row_count,
    lag(row_count) OVER (PARTITION BY table_name ORDER BY run_date) AS last_count,
    abs(row_count - last_count)::DOUBLE / nullif(last_count, 0) * 100.0::DOUBLE AS change_pct,
    coalesce(change_pct >= 30, false) AS is_anomaly
FROM calendar LEFT JOIN runs USING (table_name, run_date)
