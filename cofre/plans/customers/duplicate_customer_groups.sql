WITH RECURSIVE folded AS (
    SELECT
        id,
        lower(trim(email, ' ')) AS email,
        lower(trim(name, ' ')) AS name,
        created_at::DATE AS signup
    FROM users
),
links (one, other) AS (
    SELECT a.id, b.id FROM folded a JOIN folded b USING (email) WHERE contains(email, '@')
    UNION SELECT a.id, b.id FROM folded a JOIN folded b USING (name, signup) WHERE name <> ''
),
reachable (id, other) AS (
    SELECT id, id FROM users
    UNION SELECT r.id, l.other FROM reachable r JOIN links l ON l.one = r.other
)
SELECT
    user_id,
    group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size,
    coalesce(sum(debt) OVER (PARTITION BY group_id), 0)::DECIMAL(20, 2) AS group_active_debt
FROM (SELECT id AS user_id, min(other) AS group_id FROM reachable GROUP BY id)
LEFT JOIN (
    SELECT user_id, sum(amount) AS debt FROM loans WHERE status = 'active' GROUP BY user_id
) USING (user_id)
