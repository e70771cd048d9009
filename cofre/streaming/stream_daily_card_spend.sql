SELECT
    transaction_date::DATE AS spend_date,
    category AS categoria,
    count(*) AS transactions,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS gastos,
    max(amount) AS largest_amount
FROM card_transactions
WHERE transaction_date IS NOT NULL
GROUP BY ALL
