WITH states AS (
    SELECT id, status, feed_seq, changed_at FROM loan_feed WHERE id IS NOT NULL
    UNION SELECT id, status, NULL, NULL FROM loans
),
starts AS (
    SELECT * FROM states
    WINDOW history AS (PARTITION BY id ORDER BY feed_seq NULLS FIRST)
    QUALIFY row_number() OVER history = 1 OR status IS DISTINCT FROM lag(status) OVER history
)
SELECT
    id AS loan_id,
    row_number() OVER periods::INT AS period_no,
    status,
    changed_at AS valid_from,
    lead(changed_at) OVER periods AS valid_to,
    lead(id) OVER periods IS NULL AS is_current
FROM starts
WINDOW periods AS (PARTITION BY id ORDER BY feed_seq NULLS FIRST)
