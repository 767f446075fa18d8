SELECT line_no, item,
    coalesce(sum(vnd) FILTER (period_name = 'opening'), 0)::DECIMAL(18, 2) AS opening_amount,
    coalesce(sum(vnd) FILTER (period_name = 'closing'), 0)::DECIMAL(18, 2) AS closing_amount
FROM (VALUES
    (1, 'II.1 Tiền gửi có kỳ hạn bằng VND'),
    (2, 'II.2 Tiền gửi có kỳ hạn bằng ngoại tệ')
) lines(line_no, item)
LEFT JOIN active ON line_no = if(currency = 'VND', 1, 2)
GROUP BY ALL
