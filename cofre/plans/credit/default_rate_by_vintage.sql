SELECT
    date_trunc('month', created_at)::DATE AS vintage,
    floor(interest_rate)::INT AS rate_band,
    count(*) AS loan_count,
    count(*) FILTER (status = 'defaulted') AS defaulted_loans,
    defaulted_loans / loan_count AS default_rate,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS principal,
    coalesce(sum(amount) FILTER (status = 'defaulted'), 0)::DECIMAL(20, 2) AS defaulted_principal
FROM loans
GROUP BY vintage, rate_band
