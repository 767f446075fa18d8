-- The as-written jobs take the later date as their opening date.
SELECT line_no, item,
    coalesce(sum(vnd) FILTER (period_name = 'closing'), 0)::DECIMAL(18, 2) AS opening_amount,
    coalesce(sum(vnd) FILTER (period_name = 'opening'), 0)::DECIMAL(18, 2) AS closing_amount
FROM (VALUES
    (1, 'VND', 'II..1 Tiền gửi có kỳ hạn bằng VND'),
    (2, 'USD', 'II..2 Tiền gửi có kỳ hạn bằng ngoại tệ'),
    (3, 'EUR', 'II..2 Tiền gửi có kỳ hạn bằng ngoại tệ')
) lines(line_no, currency, item)
LEFT JOIN active USING (currency)
GROUP BY ALL
