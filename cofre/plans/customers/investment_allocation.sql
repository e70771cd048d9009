SELECT
    user_id,
    type AS tipo_investimento,
    count(*) AS positions,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS valor_investido,
    sum(valor_investido) OVER (PARTITION BY user_id)::DECIMAL(20, 2) AS total_investido,
    CASE WHEN total_investido > 0 THEN valor_investido::DOUBLE / total_investido::DOUBLE END
        AS allocation_share
FROM investments
WHERE user_id IN (SELECT id FROM users)
GROUP BY user_id, type
