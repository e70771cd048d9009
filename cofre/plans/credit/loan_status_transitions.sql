WITH moves AS (
    SELECT
        CASE WHEN b.id IS NULL THEN 'new' WHEN a.id IS NULL THEN 'deleted' ELSE 'both' END
            AS presence,
        b.status AS status_before,
        a.status AS status_after,
        count(*) AS loan_count,
        coalesce(sum(b.amount), 0)::DECIMAL(20, 2) AS principal_before,
        coalesce(sum(a.amount), 0)::DECIMAL(20, 2) AS principal_after
    FROM loans_prior b FULL JOIN loans a ON a.id = b.id
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN presence <> 'new' THEN loan_count / (
        SELECT count(*) FROM loans_prior WHERE status IS NOT DISTINCT FROM status_before
    ) END AS transition_share
FROM moves
