SELECT id AS user_id, name AS nome_completo, email, created_at AS data_cadastro
FROM users
