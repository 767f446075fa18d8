SELECT customer_id, account_id, item FROM customers JOIN type_lines USING (type_code)
UNION ALL
SELECT customer_id, account_id, 'TIỀN GỬI CỦA CÁC CÁ NHÂN' FROM customers WHERE customer_kind = 'CN'
