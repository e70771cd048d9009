WITH activity AS (
    SELECT 'loans' AS table_name, id, user_id, amount, status AS label, created_at AS ts FROM loans
    UNION ALL
    SELECT 'investments', id, user_id, amount, type, date_invested::TIMESTAMP FROM investments
    UNION ALL
    SELECT 'card_transactions', id, user_id, amount, category, transaction_date
    FROM card_transactions
),
members AS (
    SELECT
        id AS user_id,
        date_trunc('month', created_at)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM users
)
SELECT
    cohort_month,
    date_trunc('month', ts)::DATE AS activity_month,
    date_diff('month', cohort_month, activity_month)::INT AS months_since,
    cohort_size,
    count(DISTINCT user_id) AS active_customers,
    active_customers / cohort_size AS active_share
FROM members JOIN activity USING (user_id)
WHERE ts >= cohort_month
GROUP BY cohort_month, activity_month, cohort_size
