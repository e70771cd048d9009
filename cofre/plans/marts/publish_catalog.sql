WITH facts AS (
    SELECT loans.*, users.name FROM loans LEFT JOIN users ON users.id = loans.user_id
),
counted (source, row_count, filled) AS (
    SELECT 'users', count(*), [count(id), count(name), count(email), count(created_at)] FROM users
    UNION ALL
    SELECT 'loans', count(*), [
        count(id), count(user_id), count(amount), count(status), count(interest_rate),
        count(created_at)
    ] FROM loans
    UNION ALL
    SELECT 'investments', count(*), [
        count(id), count(user_id), count(type), count(amount), count(date_invested)
    ] FROM investments
    UNION ALL
    SELECT 'cards', count(*), [
        count(id), count(user_id), count(amount), count(category), count(transaction_date)
    ] FROM card_transactions
    UNION ALL
    SELECT 'facts', count(*), [
        count(id), count(user_id), count(name), count(amount), count(interest_rate), count(status),
        count(*), count(created_at)
    ] FROM facts
    UNION ALL
    SELECT 'kpis', count(*), [count(id), count(name), count(*), count(*), count(*)] FROM users
),
relations (schema_name, relation_name, kind, source, names) AS (VALUES
    ('bank_raw', 'users', 'table', 'users', 'id name email created_at'),
    ('bank_raw', 'loans', 'table', 'loans', 'id user_id amount status interest_rate created_at'),
    ('bank_raw', 'investments', 'table', 'investments', 'id user_id type amount date_invested'),
    ('bank_raw', 'card_transactions', 'table', 'cards',
        'id user_id amount category transaction_date'),
    ('bank_mart', 'stg_users', 'view', 'users', 'user_id nome_completo email data_cadastro'),
    ('bank_mart', 'stg_loans', 'view', 'loans',
        'loan_id user_id valor_emprestimo status taxa_juros data_solicitacao'),
    ('bank_mart', 'stg_investments', 'view', 'investments',
        'investment_id user_id tipo_investimento valor_investido data_investimento'),
    ('bank_mart', 'stg_cards', 'view', 'cards',
        'transaction_id user_id valor_transacao categoria data_transacao'),
    ('bank_mart', 'dim_clientes', 'table', 'users', 'user_id nome_completo email data_cadastro'),
    ('bank_mart', 'fact_credito', 'table', 'facts',
        'loan_id user_id nome_completo valor_emprestimo taxa_juros status is_inadimplente '
            || 'data_solicitacao'),
    ('bank_mart', 'kpi_performance_geral', 'table', 'kpis',
        'user_id nome_completo total_investido total_divida_ativa gastos_totais_cartao')
)
SELECT
    schema_name,
    relation_name,
    unnest(string_split(names, ' ')) AS column_name,
    kind,
    generate_subscripts(filled, 1)::INT AS column_no,
    row_count,
    row_count - unnest(filled) AS null_count
FROM relations JOIN counted USING (source)
