WITH lines AS (
    SELECT line_no, coalesce(sum(vnd) FILTER (period_name = 'opening'), 0) AS opening,
        coalesce(sum(vnd) FILTER (period_name = 'closing'), 0) AS closing,
        sum(opening) OVER () AS opening_total, sum(closing) OVER () AS closing_total
    FROM (VALUES (1), (2)) numbers(line_no)
    LEFT JOIN balances ON line_no = if(currency = 'VND', 1, 2)
    GROUP BY line_no
)
SELECT line_no,
    opening::DECIMAL(18, 2) AS opening_amount,
    ((opening * 10000000)::HUGEINT // nullif(opening_total * 100, 0)::HUGEINT * 0.001)
        ::DECIMAL(18, 2) AS opening_pct,
    closing::DECIMAL(18, 2) AS closing_amount,
    ((closing * 10000000)::HUGEINT // nullif(closing_total * 100, 0)::HUGEINT * 0.001)
        ::DECIMAL(18, 2) AS closing_pct
FROM lines
