WITH names AS (
    SELECT table_name, column_name FROM information_schema.columns
    WHERE table_name IN ('users', 'loans', 'investments', 'card_transactions')
),
cells AS (
    SELECT 'users' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM users)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'loans' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM loans)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'investments' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM investments)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'card_transactions' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM card_transactions)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
frequencies AS (
    SELECT table_name, column_name, value, count(*) AS n FROM cells GROUP BY ALL
)
SELECT
    table_name,
    column_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    count(value) AS distinct_count,
    count(value) FILTER (n > 1) AS repeated_values,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
    max(length(value))
        FILTER (column_name IN ('name', 'email', 'status', 'type', 'category'))::INT AS max_length
FROM names LEFT JOIN frequencies USING (table_name, column_name)
GROUP BY ALL
