SELECT
    changed_at::DATE AS feed_date,
    count(*) AS deliveries,
    count(DISTINCT feed_seq) AS messages,
    count(DISTINCT feed_seq) FILTER (f.id IS NULL) AS null_ids,
    count(DISTINCT feed_seq) FILTER (amount IS NULL) AS null_amounts,
    count(DISTINCT feed_seq) FILTER (amount < 0 OR amount > 1000000) AS out_of_range,
    count(DISTINCT feed_seq) FILTER (amount <= 0) AS not_positive,
    count(DISTINCT feed_seq) FILTER (status NOT IN ('active', 'paid', 'defaulted')) AS bad_statuses,
    count(DISTINCT feed_seq) FILTER (user_id IS NOT NULL AND u.id IS NULL) AS unknown_users
FROM loan_feed f LEFT JOIN users u ON u.id = f.user_id
GROUP BY feed_date
