SELECT place AS line_no, item, count(c.type_code) AS record_count,
    count(DISTINCT customer_id) AS customer_count
FROM type_lines t LEFT JOIN customers c ON c.type_code = t.type_code GROUP BY ALL
UNION ALL
SELECT (SELECT 1 + count(*)::INT FROM type_lines), 'TIỀN GỬI CỦA CÁC CÁ NHÂN', count(*),
    count(DISTINCT customer_id)
FROM customers WHERE customer_kind = 'CN'
