SELECT
    id AS transaction_id,
    user_id,
    amount AS valor_transacao,
    category AS categoria,
    transaction_date AS data_transacao
FROM card_transactions
