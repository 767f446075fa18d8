SELECT customer_id, account_id, customer_kind, (
    SELECT coalesce(sum(vnd), 0) FROM closing_contracts s
    WHERE s.customer_id = c.customer_id AND product = 'savings'
) AS savings_vnd
FROM customers c
