WITH sizes (model, earlier, offered, failing) AS (
    SELECT 'dim_clientes', (SELECT count(*) FROM users_prior), count(*),
        count(*) FILTER (email IS NULL OR holders > 1)
    FROM (SELECT email, count(*) OVER (PARTITION BY email) AS holders FROM users)
    UNION ALL
    SELECT 'fact_credito', (SELECT count(*) FROM loans_prior), count(*),
        count(*) FILTER (amount IS NULL OR amount <= 0 OR amount > 1000000)
    FROM loans
)
SELECT
    1 AS attempt,
    model,
    offered AS offered_rows,
    failing AS failing_rows,
    sum(failing) OVER () = 0 AS published,
    CASE WHEN published THEN offered ELSE earlier END AS visible_rows
FROM sizes
UNION ALL
SELECT 2, model, offered - failing, 0, true, offered - failing FROM sizes
