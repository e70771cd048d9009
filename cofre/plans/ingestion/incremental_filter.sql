WITH new_card_transactions AS (
    SELECT s.* FROM card_transactions s,
        (SELECT max(transaction_date) AS mark FROM card_transactions_prior)
    WHERE mark IS NULL OR transaction_date > mark
)
SELECT * FROM new_card_transactions
