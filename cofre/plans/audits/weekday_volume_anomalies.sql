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
        unnest(
            generate_series(min(run_date), (SELECT max(run_date) FROM runs), INTERVAL 1 DAY)
        )::DATE AS run_date
    FROM runs
    GROUP BY table_name
),
days AS (
    SELECT table_name, run_date, coalesce(n, 0) AS row_count
    FROM calendar LEFT JOIN runs USING (table_name, run_date)
)
SELECT
    r.*,
    list(e.row_count ORDER BY e.row_count)[(count(*) + 1) // 2] AS usual_count,
    abs(r.row_count - usual_count)::DOUBLE / nullif(usual_count, 0) * 100.0::DOUBLE AS change_pct
FROM days r JOIN days e
    ON e.table_name = r.table_name AND r.run_date - e.run_date IN (7, 14, 21, 28, 35, 42, 49, 56)
GROUP BY r.table_name, r.run_date, r.row_count
HAVING count(*) >= 3
    AND (usual_count = 0 OR change_pct >= 30)
    AND abs(r.row_count - usual_count) > 3 * sqrt(greatest(usual_count, 1))
