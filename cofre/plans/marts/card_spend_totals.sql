SELECT user_id, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS gastos_totais_cartao
FROM card_transactions
WHERE user_id IS NOT NULL
GROUP BY user_id
