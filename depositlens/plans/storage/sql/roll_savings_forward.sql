SELECT customer_id, account_id, customer_kind, day AS as_of_date, (
    SELECT coalesce(sum(vnd), 0) FROM active a
    WHERE a.customer_id = c.customer_id AND a.day = p.day AND product = 'savings'
) AS savings_vnd
FROM customers c JOIN periods p ON period_name = if(customer_kind = 'CN', 'closing', 'opening')
