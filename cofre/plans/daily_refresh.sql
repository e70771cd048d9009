WITH new_users AS (
    SELECT s.* FROM users s, (SELECT max(created_at) AS mark FROM users_prior)
    WHERE mark IS NULL OR created_at > mark
),
raw_users AS (
    SELECT * FROM new_users
    UNION ALL SELECT * FROM users_prior ANTI JOIN new_users USING (id)
),
new_loans AS (
    SELECT s.* FROM loans s, (SELECT max(created_at) AS mark FROM loans_prior)
    WHERE mark IS NULL OR created_at > mark
),
raw_loans AS (
    SELECT * FROM new_loans
    UNION ALL SELECT * FROM loans_prior ANTI JOIN new_loans USING (id)
),
new_investments AS (
    SELECT s.* FROM investments s, (SELECT max(date_invested) AS mark FROM investments_prior)
    WHERE mark IS NULL OR date_invested > mark
),
raw_investments AS (
    SELECT * FROM new_investments
    UNION ALL SELECT * FROM investments_prior ANTI JOIN new_investments USING (id)
),
new_card_transactions AS (
    SELECT s.* FROM card_transactions s,
        (SELECT max(transaction_date) AS mark FROM card_transactions_prior)
    WHERE mark IS NULL OR transaction_date > mark
),
raw_card_transactions AS (
    SELECT * FROM new_card_transactions
    UNION ALL SELECT * FROM card_transactions_prior ANTI JOIN new_card_transactions USING (id)
),
kpi AS (
    SELECT
        u.id AS user_id,
        u.name AS nome_completo,
        (SELECT coalesce(sum(amount), 0)::DECIMAL(20, 2) FROM raw_investments
         WHERE user_id = u.id) AS total_investido,
        (SELECT coalesce(sum(amount), 0)::DECIMAL(20, 2) FROM raw_loans
         WHERE user_id = u.id AND status = 'active') AS total_divida_ativa,
        (SELECT coalesce(sum(amount), 0)::DECIMAL(20, 2) FROM raw_card_transactions
         WHERE user_id = u.id) AS gastos_totais_cartao
    FROM raw_users u
)
SELECT * FROM kpi
