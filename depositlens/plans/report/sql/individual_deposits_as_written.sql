WITH joined AS (
    SELECT p.period_name,
        coalesce(if(a.currency IN ('USD', 'EUR'), a.vnd, a.amount), 0) + coalesce(l.balance, 0)
            AS amount
    FROM periods p
    JOIN customers c ON customer_kind = 'CN'
    LEFT JOIN active a ON a.day = p.day AND a.customer_id = c.customer_id AND a.product = 'savings'
    LEFT JOIN last_rows l ON l.day = p.day AND l.account_id = c.account_id
)
-- The as-written jobs take the later date as their opening date.
SELECT 1 AS line_no, 'TIỀN GỬI CỦA CÁC CÁ NHÂN' AS item,
    round(coalesce(sum(amount) FILTER (period_name = 'closing'), 0))::DECIMAL(38, 2)
        AS opening_amount,
    round(coalesce(sum(amount) FILTER (period_name = 'opening'), 0))::DECIMAL(38, 2)
        AS closing_amount
FROM joined
