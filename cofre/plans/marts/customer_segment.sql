WITH segments AS (
    SELECT
        u.id AS user_id,
        coalesce(sum(i.amount), 0)::DECIMAL(20, 2) AS total_investido,
        CASE WHEN total_investido > 50000 THEN 'Alta Renda' ELSE 'Varejo' END AS segmento_cliente
    FROM users u LEFT JOIN investments i ON i.user_id = u.id
    GROUP BY u.id
)
SELECT * FROM segments
