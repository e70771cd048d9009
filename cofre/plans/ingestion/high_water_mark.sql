SELECT 'users' AS table_name, max(created_at) AS max_ts FROM users_prior
UNION ALL SELECT 'loans', max(created_at) FROM loans_prior
UNION ALL SELECT 'investments', max(date_invested)::TIMESTAMP FROM investments_prior
UNION ALL SELECT 'card_transactions', max(transaction_date) FROM card_transactions_prior
