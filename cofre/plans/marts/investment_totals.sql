SELECT user_id, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_investido
FROM investments
WHERE user_id IS NOT NULL
GROUP BY user_id
