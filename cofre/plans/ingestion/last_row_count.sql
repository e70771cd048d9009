WITH runs AS (
    SELECT table_name, logged_at, max(rows_extracted) AS current_count
    FROM ingestion_metrics
    WHERE logged_at IS NOT NULL
    GROUP BY ALL
)
SELECT table_name, logged_at, current_count AS last_count
FROM runs
QUALIFY logged_at = max(logged_at) OVER (PARTITION BY table_name)
