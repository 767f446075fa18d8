SELECT line_no, item,
    coalesce(sum(vnd) FILTER (period_name = 'opening'), 0)::DECIMAL(18, 2) AS opening_amount,
    coalesce(sum(vnd) FILTER (period_name = 'closing'), 0)::DECIMAL(18, 2) AS closing_amount
FROM (VALUES
    (1, 'I.1 Tiền gửi không kỳ hạn bằng VND'),
    (2, 'I.2 Tiền gửi không kỳ hạn bằng ngoại tệ')
) lines(line_no, item)
LEFT JOIN balances ON line_no = if(currency = 'VND', 1, 2)
GROUP BY ALL
