WITH runs AS (
    SELECT table_name, logged_at, max(rows_extracted) AS current_count
    FROM ingestion_metrics
    WHERE logged_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    table_name,
    logged_at,
    lag(current_count) OVER (PARTITION BY table_name ORDER BY logged_at) AS last_count,
    current_count,
    abs(current_count - last_count)::DOUBLE / nullif(last_count, 0) * 100.0::DOUBLE AS change_pct
FROM runs
QUALIFY change_pct >= 30
