SELECT contract_id, customer_id, if(was_updated, 'VND', currency) AS currency,
    if(was_updated, vnd, amount) AS amount, start_date, maturity_date, was_updated
FROM (
    SELECT *, (
        start_date <= DATE '2024-06-30' AND DATE '2024-06-30' < maturity_date
        AND currency IN ('USD', 'EUR')
    ) IS TRUE AS was_updated
    FROM contracts WHERE product = 'term'
)
