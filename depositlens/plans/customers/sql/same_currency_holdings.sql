SELECT c.customer_id, account_id, b.currency, balance,
    coalesce(sum(amount) FILTER (product = 'savings'), 0) AS savings_amount,
    coalesce(sum(amount) FILTER (product = 'term'), 0) AS term_amount
FROM (SELECT DISTINCT customer_id, account_id FROM customers WHERE customer_id IS NOT NULL) c
JOIN closing_balances b USING (account_id)
LEFT JOIN closing_contracts k ON k.customer_id = c.customer_id AND k.currency = b.currency
GROUP BY ALL
