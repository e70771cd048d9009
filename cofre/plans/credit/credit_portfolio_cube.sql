WITH segments AS (
    SELECT
        u.id AS user_id,
        coalesce(sum(i.amount), 0)::DECIMAL(20, 2) AS total_investido,
        CASE WHEN total_investido > 50000 THEN 'Alta Renda' ELSE 'Varejo' END AS segmento_cliente
    FROM users u LEFT JOIN investments i ON i.user_id = u.id
    GROUP BY u.id
),
book AS (
    SELECT
        loans.*,
        coalesce(segmento_cliente, 'unknown') AS segmento_cliente,
        year(created_at)::INT AS loan_year,
        CASE WHEN interest_rate IS NOT NULL AND amount > 0 THEN amount END AS weight
    FROM loans LEFT JOIN segments USING (user_id)
)
SELECT
    grouping(segmento_cliente) = 1 AS all_segments,
    grouping(status) = 1 AS all_statuses,
    grouping(loan_year) = 1 AS all_years,
    segmento_cliente,
    status,
    loan_year,
    count(*) AS loan_count,
    count(DISTINCT user_id) AS borrowers,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS principal,
    sum(weight * interest_rate)::DOUBLE / sum(weight)::DOUBLE AS weighted_rate
FROM book
GROUP BY CUBE (segmento_cliente, status, loan_year)
HAVING count(*) > 0
