WITH segments_before AS (
    SELECT
        u.id AS user_id,
        coalesce(sum(i.amount), 0)::DECIMAL(20, 2) AS total_investido,
        CASE WHEN total_investido > 50000 THEN 'Alta Renda' ELSE 'Varejo' END AS segmento_cliente
    FROM users_prior u LEFT JOIN investments_prior i ON i.user_id = u.id
    GROUP BY u.id
),
segments_after AS (
    SELECT
        u.id AS user_id,
        coalesce(sum(i.amount), 0)::DECIMAL(20, 2) AS total_investido,
        CASE WHEN total_investido > 50000 THEN 'Alta Renda' ELSE 'Varejo' END AS segmento_cliente
    FROM users u LEFT JOIN investments i ON i.user_id = u.id
    GROUP BY u.id
)
SELECT
    coalesce(b.segmento_cliente, 'absent') AS segment_before,
    coalesce(a.segmento_cliente, 'absent') AS segment_after,
    count(*) AS customers,
    coalesce(sum(b.total_investido), 0)::DECIMAL(20, 2) AS invested_before,
    coalesce(sum(a.total_investido), 0)::DECIMAL(20, 2) AS invested_after
FROM segments_before b FULL JOIN segments_after a USING (user_id)
GROUP BY ALL
