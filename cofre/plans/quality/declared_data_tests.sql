WITH results (model, column_name, check_name, tested_rows, failures) AS (
    SELECT 'dim_clientes', 'email', 'unique', count(*),
        (SELECT count(email) FROM (SELECT email FROM users GROUP BY email HAVING count(*) > 1))
    FROM users
    UNION ALL
    SELECT 'stg_cards', 'transaction_id', 'unique', count(*),
        (SELECT count(id) FROM (SELECT id FROM card_transactions GROUP BY id HAVING count(*) > 1))
    FROM card_transactions
    UNION ALL
    SELECT 'stg_cards', 'data_transacao', 'not_null', count(*), count(*) - count(transaction_date)
    FROM card_transactions
    UNION ALL
    SELECT 'stg_loans', 'valor_emprestimo', 'accepted_range', count(*),
        count(*) FILTER (amount NOT BETWEEN 0 AND 1000000)
    FROM loans
    UNION ALL
    SELECT 'stg_loans', 'taxa_juros', 'accepted_range', count(*),
        count(*) FILTER (interest_rate NOT BETWEEN 0 AND 100)
    FROM loans
    UNION ALL
    SELECT 'stg_investments', 'valor_investido', 'accepted_range', count(*),
        count(*) FILTER (amount < 0)
    FROM investments
    UNION ALL
    SELECT 'stg_cards', 'valor_transacao', 'accepted_range', count(*),
        count(*) FILTER (amount > 10000)
    FROM card_transactions
    UNION ALL
    SELECT 'kpi_performance_geral', 'total_divida_ativa', 'accepted_range', count(*),
        count(*) FILTER (id IN (
            SELECT user_id FROM loans WHERE status = 'active' GROUP BY ALL HAVING sum(amount) < 0
        ))
    FROM users
    UNION ALL
    SELECT 'fact_credito', 'status', 'accepted_values', count(*),
        count(*) FILTER (status NOT IN ('active', 'paid', 'defaulted'))
    FROM loans
    UNION ALL
    SELECT 'stg_cards', 'user_id', 'relationships', count(*),
        count(user_id) FILTER (user_id NOT IN (SELECT id FROM users))
    FROM card_transactions
)
SELECT *, failures = 0 AS passed FROM results
