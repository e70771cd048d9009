WITH latest AS (
    SELECT id, user_id, amount, status, interest_rate, created_at
    FROM loan_feed
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY feed_seq DESC) = 1
),
book AS (
    SELECT * FROM latest UNION ALL SELECT * FROM loans ANTI JOIN latest USING (id)
)
SELECT user_id, count(*) AS active_loans, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_divida
FROM book
WHERE status = 'active' AND user_id IS NOT NULL
GROUP BY user_id
