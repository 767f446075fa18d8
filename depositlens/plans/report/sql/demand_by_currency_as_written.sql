-- Each balance is repeated by a real join, once per balance in its currency at the other date.
WITH sums AS (
    SELECT period_name, currency, sum(vnd) AS vnd FROM midnight_balances GROUP BY ALL
),
repeated AS (
    SELECT s.* FROM sums s
    LEFT JOIN midnight_balances o ON o.currency = s.currency AND o.period_name <> s.period_name
)
-- The as-written jobs take the later date as their opening date.
SELECT line_no, item,
    coalesce(sum(vnd) FILTER (period_name = 'closing'), 0) AS opening_amount,
    coalesce(sum(vnd) FILTER (period_name = 'opening'), 0) AS closing_amount
FROM (VALUES
    (1, 'VND', 'I..1Tiền gửi không kỳ hạn bằng VND'),
    (2, 'USD', 'I..2 Tiền gửi không kỳ hạn bằng ngoại tệ'),
    (2, 'EUR', 'I..2 Tiền gửi không kỳ hạn bằng ngoại tệ')
) lines(line_no, currency, item)
LEFT JOIN repeated USING (currency)
GROUP BY ALL
