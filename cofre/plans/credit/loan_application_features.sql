SELECT
    id AS loan_id,
    (SELECT coalesce(sum(i.amount), 0)::DECIMAL(20, 2) FROM investments i
     WHERE i.user_id = l.user_id AND date_invested < l.created_at::DATE) AS invested_before,
    (SELECT count(*) FROM loans e
     WHERE e.user_id = l.user_id AND e.created_at < l.created_at) AS earlier_loans,
    (SELECT count(*) FROM card_transactions c
     WHERE c.user_id = l.user_id AND transaction_date < l.created_at
        AND transaction_date >= l.created_at - INTERVAL 90 DAY) AS card_count_90d,
    (SELECT coalesce(sum(c.amount), 0)::DECIMAL(20, 2) FROM card_transactions c
     WHERE c.user_id = l.user_id AND transaction_date < l.created_at
        AND transaction_date >= l.created_at - INTERVAL 90 DAY) AS card_spend_90d,
    (SELECT max(transaction_date) FROM card_transactions c
     WHERE c.user_id = l.user_id AND transaction_date < l.created_at) AS last_card_at
FROM loans l
