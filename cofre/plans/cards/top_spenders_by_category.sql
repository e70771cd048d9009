WITH spend AS (
    SELECT
        date_trunc('month', transaction_date)::DATE AS month_start,
        category AS categoria,
        user_id,
        sum(amount)::DECIMAL(20, 2) AS gastos,
        count(*) AS transactions
    FROM card_transactions
    WHERE amount IS NOT NULL AND category IS NOT NULL AND transaction_date IS NOT NULL
        AND user_id IN (SELECT id FROM users)
    GROUP BY ALL
)
SELECT
    month_start,
    categoria,
    row_number() OVER (PARTITION BY month_start, categoria ORDER BY gastos DESC, user_id)::INT
        AS rank_no,
    user_id,
    gastos,
    transactions
FROM spend
QUALIFY rank_no <= 5
