SELECT
    id AS transaction_id,
    user_id,
    count(*) OVER recent AS count_30d,
    coalesce(sum(amount) OVER recent, 0)::DECIMAL(20, 2) AS spend_30d
FROM card_transactions
WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL
WINDOW recent AS (
    PARTITION BY user_id ORDER BY epoch_us(transaction_date)
    RANGE BETWEEN 30 * 86400000000 - 1 PRECEDING AND CURRENT ROW
)
