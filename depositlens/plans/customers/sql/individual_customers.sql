SELECT * FROM customers WHERE customer_kind = 'CN'
