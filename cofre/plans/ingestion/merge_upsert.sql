WITH latest AS (
    SELECT id, user_id, amount, status, interest_rate, created_at
    FROM loan_feed
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY feed_seq DESC) = 1
),
book AS (
    SELECT * FROM latest UNION ALL SELECT * FROM loans ANTI JOIN latest USING (id)
)
SELECT * FROM book
UNION ALL
SELECT id, user_id, amount, status, interest_rate, created_at
FROM (SELECT DISTINCT * FROM loan_feed WHERE id IS NULL)
