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
defaults AS (
    SELECT
        user_id,
        count(*) AS defaulted_loans,
        coalesce(sum(amount), 0)::DECIMAL(20, 2) AS defaulted_principal
    FROM loans
    WHERE status = 'defaulted'
    GROUP BY user_id
)
SELECT
    defaults.*,
    total_divida_ativa,
    total_investido,
    greatest(defaulted_principal + total_divida_ativa - total_investido, 0)::DECIMAL(20, 2)
        AS uncovered
FROM defaults JOIN kpi USING (user_id)
