WITH quartiles AS (
    SELECT
        category,
        list(amount ORDER BY amount)[(count(*) + 3) // 4] AS q1,
        list(amount ORDER BY amount)[(3 * count(*) + 3) // 4] AS q3
    FROM card_transactions
    WHERE amount > 0
    GROUP BY category
)
SELECT
    id AS transaction_id,
    user_id,
    c.category AS categoria,
    amount,
    (q3 + 3 * (q3 - q1))::DECIMAL(20, 2) AS upper_bound
FROM card_transactions c JOIN quartiles q ON q.category IS NOT DISTINCT FROM c.category
WHERE amount > upper_bound
