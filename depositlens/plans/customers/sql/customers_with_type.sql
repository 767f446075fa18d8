SELECT customer_id, account_id, type_code, type_id, type_name
FROM customers LEFT JOIN enterprise_types USING (type_code)
