SELECT
    id AS investment_id,
    user_id,
    type AS tipo_investimento,
    amount AS valor_investido,
    date_invested::TIMESTAMP AS data_investimento
FROM investments
