SELECT product, contract_id, 'no_customer' AS fault, customer_id
FROM contracts ANTI JOIN customers USING (customer_id)
UNION ALL SELECT product, contract_id, 'unlisted_currency', customer_id
FROM contracts ANTI JOIN rates USING (currency)
UNION ALL SELECT product, contract_id, 'bad_amount', customer_id
FROM contracts WHERE amount IS NULL OR amount <= 0
UNION ALL SELECT product, contract_id, 'no_date', customer_id
FROM contracts WHERE start_date IS NULL OR maturity_date IS NULL
UNION ALL SELECT product, contract_id, 'never_active', customer_id
FROM contracts WHERE maturity_date <= start_date
