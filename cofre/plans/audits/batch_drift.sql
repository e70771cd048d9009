WITH activity AS (
    SELECT 'loans' AS table_name, id, user_id, amount, status AS label, created_at AS ts FROM loans
    UNION ALL
    SELECT 'investments', id, user_id, amount, type, date_invested::TIMESTAMP FROM investments
    UNION ALL
    SELECT 'card_transactions', id, user_id, amount, category, transaction_date
    FROM card_transactions
),
earlier AS (
    SELECT 'loans' AS table_name, id, user_id, amount, status AS label, created_at AS ts
    FROM loans_prior
    UNION ALL
    SELECT 'investments', id, user_id, amount, type, date_invested::TIMESTAMP FROM investments_prior
    UNION ALL
    SELECT 'card_transactions', id, user_id, amount, category, transaction_date
    FROM card_transactions_prior
),
judged AS (
    SELECT *, false AS in_batch FROM earlier
    UNION ALL
    SELECT activity.*, true
    FROM activity LEFT JOIN (SELECT table_name, max(ts) AS mark FROM earlier GROUP BY ALL)
        USING (table_name)
    WHERE mark IS NULL OR ts > mark
),
features (table_name, in_batch, feature, value) AS (
    SELECT table_name, in_batch, 'label', label FROM judged WHERE table_name <> 'loans'
    UNION ALL
    SELECT table_name, in_batch, 'amount',
        (sign(amount) * length(floor(abs(amount))::VARCHAR))::VARCHAR
    FROM judged
),
shares AS (
    SELECT
        table_name,
        feature,
        count(*) FILTER (NOT in_batch) AS loaded,
        count(*) FILTER (in_batch) AS arriving,
        (arriving + 0.5) / sum(arriving + 0.5) OVER (PARTITION BY table_name, feature) AS p,
        (loaded + 0.5) / sum(loaded + 0.5) OVER (PARTITION BY table_name, feature) AS q
    FROM features
    GROUP BY table_name, feature, value
)
SELECT
    table_name,
    feature,
    sum(loaded)::BIGINT AS loaded_rows,
    sum(arriving)::BIGINT AS batch_rows,
    sum((p - q) * ln(p / q)) AS stability_index,
    stability_index >= 0.25 AND stability_index > (1 / loaded_rows + 1 / batch_rows)
        * (count(*) - 1 + 2 * sqrt((count(*) - 1) * ln(1000)) + 2 * ln(1000)) AS has_drifted
FROM shares
GROUP BY table_name, feature
HAVING loaded_rows > 0 AND batch_rows > 0
