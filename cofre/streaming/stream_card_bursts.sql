WITH payments AS (
    SELECT *, lag(transaction_date) OVER (PARTITION BY user_id ORDER BY transaction_date, id)
        + INTERVAL 10 MINUTE < transaction_date AS after_silence
    FROM card_transactions
    WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL
),
sessions AS (
    SELECT *, count(*) FILTER (after_silence)
        OVER (PARTITION BY user_id ORDER BY transaction_date, id) AS session_no
    FROM payments
)
SELECT
    user_id,
    min(transaction_date) AS first_at,
    max(transaction_date) AS last_at,
    count(*) AS transactions,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS gastos
FROM sessions
GROUP BY user_id, session_no
HAVING count(*) >= 5
