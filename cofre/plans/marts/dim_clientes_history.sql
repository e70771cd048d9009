WITH versions AS (
    SELECT *, TIMESTAMP '2024-12-01 05:00:00' AS valid_from, NULL AS valid_to
    FROM (SELECT * FROM users_prior INTERSECT SELECT * FROM users)
    UNION ALL
    SELECT *, TIMESTAMP '2024-12-01 05:00:00', TIMESTAMP '2025-01-01'
    FROM (SELECT * FROM users_prior EXCEPT SELECT * FROM users)
    UNION ALL
    SELECT *, TIMESTAMP '2025-01-01', NULL
    FROM (SELECT * FROM users EXCEPT SELECT * FROM users_prior)
)
SELECT
    id AS user_id,
    valid_from,
    valid_to,
    valid_to IS NULL AS is_current,
    name AS nome_completo,
    email,
    created_at AS data_cadastro
FROM versions
