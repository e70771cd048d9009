SELECT user_id, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_divida_ativa
FROM loans
WHERE user_id IS NOT NULL AND status = 'active'
GROUP BY user_id
