SELECT id, user_id, type, amount, date_invested::TIMESTAMP AS date_invested
FROM investments
