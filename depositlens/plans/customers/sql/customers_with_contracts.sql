SELECT c.customer_id, account_id, type_code, contract_id, currency, amount, maturity_date
FROM customers c LEFT JOIN closing_contracts t ON t.customer_id = c.customer_id AND product = 'term'
