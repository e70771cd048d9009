WITH dates AS (SELECT DISTINCT changed_at::DATE AS book_date FROM loan_feed),
states AS (
    SELECT id, feed_seq, changed_at::DATE AS day, status, amount FROM loan_feed WHERE id IS NOT NULL
    UNION ALL SELECT id, NULL, DATE '0001-01-01', status, amount FROM loans
),
closes AS (
    SELECT book_date, back, id, status, amount
    FROM dates, (VALUES (0), (1)) days (back), states
    WHERE day <= book_date - back
    QUALIFY
        row_number() OVER (PARTITION BY book_date, back, id ORDER BY feed_seq DESC NULLS LAST) = 1
),
held AS (
    SELECT book_date, status, id, bool_or(back = 0) AS now, bool_or(back = 1) AS before,
        sum(amount) FILTER (back = 0) AS amount
    FROM closes
    GROUP BY ALL
)
SELECT
    book_date,
    status,
    count(*) FILTER (now) AS loan_count,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS principal,
    count(*) FILTER (now AND NOT before) AS entered,
    count(*) FILTER (before AND NOT now) AS exited
FROM held
GROUP BY ALL
