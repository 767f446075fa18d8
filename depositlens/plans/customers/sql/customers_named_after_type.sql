SELECT customer_id, account_id, type_code,
    customer_name LIKE '%' || type_name || '%' AS names_its_type
FROM customers JOIN enterprise_types USING (type_code)
