WITH monthly AS (
    SELECT
        date_trunc('month', transaction_date)::DATE AS month_start,
        category AS categoria,
        count(*) AS transactions,
        count(DISTINCT user_id) AS customers,
        coalesce(sum(amount), 0)::DECIMAL(20, 2) AS gastos,
        coalesce(sum(amount) FILTER (amount < 0), 0)::DECIMAL(20, 2) AS refunds
    FROM card_transactions
    WHERE transaction_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, p.gastos AS previous_gastos
FROM monthly m LEFT JOIN monthly p
    ON p.categoria IS NOT DISTINCT FROM m.categoria
    AND p.month_start + INTERVAL 1 MONTH = m.month_start
