WITH calendar AS (
    SELECT unnest(
        generate_series(min(changed_at)::DATE, max(changed_at)::DATE, INTERVAL 1 DAY)
    )::DATE AS feed_date
    FROM card_feed
)
SELECT
    feed_date,
    count(DISTINCT feed_seq) AS messages,
    lag(messages) OVER (ORDER BY feed_date) AS last_count,
    abs(messages - last_count)::DOUBLE / nullif(last_count, 0) * 100.0::DOUBLE AS change_pct,
    coalesce(change_pct >= 30, false) AS is_anomaly
FROM calendar LEFT JOIN card_feed ON changed_at::DATE = feed_date
GROUP BY feed_date
