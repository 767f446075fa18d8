WITH name_totals AS (
    SELECT p.period_name, t.type_name,
        sum(coalesce(if(a.currency IN ('USD', 'EUR'), a.vnd, a.amount), 0) + coalesce(l.balance, 0))
            AS total
    FROM periods p
    CROSS JOIN (customers c JOIN enterprise_types t USING (type_code))
    LEFT JOIN active a ON a.day = p.day AND a.customer_id = c.customer_id AND a.product = 'term'
    LEFT JOIN last_rows l ON l.day = p.day AND l.account_id = c.account_id
    GROUP BY ALL
),
matched AS (
    SELECT place, item, period_name, total
    FROM type_lines LEFT JOIN name_totals n ON item LIKE '%' || n.type_name || '%'
    QUALIFY row_number() OVER (
        PARTITION BY place, period_name ORDER BY length(n.type_name) DESC, n.type_name
    ) = 1
)
-- The as-written jobs take the later date as their opening date.
SELECT copy_no, item,
    coalesce(sum(total) FILTER (period_name = 'closing' AND copy_no = 1), 0) AS opening_amount,
    coalesce(sum(total) FILTER (period_name = 'opening'), 0) AS closing_amount
FROM matched, (VALUES (1), (2)) copies(copy_no)
GROUP BY copy_no, place, item
