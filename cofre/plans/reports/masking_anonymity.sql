WITH segments AS (
    SELECT
        u.id AS user_id,
        coalesce(sum(i.amount), 0)::DECIMAL(20, 2) AS total_investido,
        CASE WHEN total_investido > 50000 THEN 'Alta Renda' ELSE 'Varejo' END AS segmento_cliente
    FROM users u LEFT JOIN investments i ON i.user_id = u.id
    GROUP BY u.id
),
masked AS (
    SELECT
        *,
        regexp_extract_all(name, '[^ \t\n\v\f\r]+') AS words,
        CASE
            WHEN name IS NULL THEN ''
            WHEN len(words) = 0 THEN name
            WHEN len(words) = 1 THEN words[1]
            ELSE words[1] || ' ' || chr(unicode(words[2])) || '.'
        END AS nome
    FROM users
)
SELECT
    segmento_cliente,
    crowd_size,
    count(DISTINCT nome) AS masked_names,
    count(*) AS customers
FROM (
    SELECT *, count(*) OVER (PARTITION BY segmento_cliente, nome) AS crowd_size
    FROM masked JOIN segments ON user_id = id
)
GROUP BY ALL
