SELECT 1 AS line_no, 'TIỀN GỬI CỦA CÁC CÁ NHÂN' AS item,
    coalesce(sum(vnd) FILTER (period_name = 'opening'), 0)::DECIMAL(18, 2) AS opening_amount,
    coalesce(sum(vnd) FILTER (period_name = 'closing'), 0)::DECIMAL(18, 2) AS closing_amount
FROM owned WHERE customer_kind = 'CN' AND product <> 'term'
