SELECT
    changed_at::DATE AS batch_date,
    id,
    count(*) AS n_records,
    count(DISTINCT feed_seq) AS n_messages,
    count(DISTINCT (user_id, amount, category, transaction_date)) > 1 AS conflicting
FROM card_feed
GROUP BY batch_date, id
HAVING count(id) > 1
