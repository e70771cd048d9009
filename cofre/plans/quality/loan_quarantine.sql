WITH judged AS (
    SELECT *, concat_ws(
        ',',
        CASE WHEN amount IS NULL THEN 'null_amount' END,
        CASE WHEN amount < 0 OR amount > 1000000 THEN 'out_of_range' END,
        CASE WHEN amount <= 0 THEN 'not_positive' END,
        CASE WHEN status NOT IN ('active', 'paid', 'defaulted') THEN 'bad_status' END
    ) AS found
    FROM loans
)
SELECT
    id AS loan_id,
    amount,
    status,
    CASE WHEN found = '' THEN 'accepted' ELSE 'quarantine' END AS destination,
    nullif(found, '') AS reasons
FROM judged
