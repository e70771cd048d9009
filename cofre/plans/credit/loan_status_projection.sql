WITH RECURSIVE states AS (
    SELECT unnest(['active', 'paid', 'defaulted', 'other']) AS state
),
book_before AS (
    SELECT
        id,
        CASE WHEN status IN ('active', 'paid', 'defaulted') THEN status ELSE 'other' END AS state
    FROM loans_prior
),
book AS (
    SELECT
        id,
        amount,
        CASE WHEN status IN ('active', 'paid', 'defaulted') THEN status ELSE 'other' END AS state
    FROM loans
),
chances (source, target, p) AS (
    SELECT b.state, a.state, count(*) / sum(count(*)) OVER (PARTITION BY b.state)
    FROM book_before b JOIN book a USING (id)
    GROUP BY b.state, a.state
    UNION ALL
    SELECT state, state, 1 FROM states
    WHERE state NOT IN (SELECT state FROM book_before SEMI JOIN book USING (id))
    UNION ALL
    SELECT state, state, 0 FROM states
),
projection (step, loan_state, expected_loans, expected_principal) AS (
    SELECT 0, state, count(id)::DOUBLE, coalesce(sum(amount) FILTER (amount > 0), 0)::DOUBLE
    FROM states LEFT JOIN book USING (state)
    GROUP BY state
    UNION ALL
    SELECT step + 1, target, sum(expected_loans * p), sum(expected_principal * p)
    FROM projection JOIN chances ON source = loan_state
    WHERE step < 12
    GROUP BY step, target
)
SELECT * FROM projection
