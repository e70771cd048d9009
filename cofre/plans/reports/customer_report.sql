WITH kpi AS (
    SELECT
        u.id AS user_id,
        u.name AS nome_completo,
        (SELECT coalesce(sum(amount), 0)::DECIMAL(20, 2) FROM investments
         WHERE user_id = u.id) AS total_investido,
        (SELECT coalesce(sum(amount), 0)::DECIMAL(20, 2) FROM loans
         WHERE user_id = u.id AND status = 'active') AS total_divida_ativa
    FROM users u
),
balances AS (
    SELECT
        *,
        (total_investido - total_divida_ativa)::DECIMAL(20, 2) AS saldo_liquido,
        CASE WHEN total_investido > 50000 THEN 'Alta Renda' ELSE 'Varejo' END AS segmento_cliente
    FROM kpi
),
masked AS (
    SELECT
        *,
        regexp_extract_all(nome_completo, '[^ \t\n\v\f\r]+') AS words,
        CASE
            WHEN nome_completo IS NULL THEN ''
            WHEN len(words) = 0 THEN nome_completo
            WHEN len(words) = 1 THEN words[1]
            ELSE words[1] || ' ' || chr(unicode(words[2])) || '.'
        END AS nome
    FROM balances
)
SELECT
    row_number() OVER (ORDER BY saldo_liquido DESC, user_id)::INT AS rank_no,
    nome,
    saldo_liquido AS saldo,
    segmento_cliente AS categoria
FROM masked
QUALIFY rank_no <= 5
