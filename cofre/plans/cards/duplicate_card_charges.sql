SELECT
    id AS transaction_id,
    lag(id) OVER alike AS previous_id,
    user_id,
    amount,
    epoch_us(transaction_date) - epoch_us(lag(transaction_date) OVER alike) AS gap_micros
FROM card_transactions
WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL AND amount > 0
WINDOW alike AS (PARTITION BY user_id, amount, category ORDER BY transaction_date, id)
QUALIFY gap_micros <= 60000000
