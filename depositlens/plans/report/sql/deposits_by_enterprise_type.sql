SELECT place AS line_no, item,
    coalesce(sum(vnd) FILTER (period_name = 'opening'), 0)::DECIMAL(18, 2) AS opening_amount,
    coalesce(sum(vnd) FILTER (period_name = 'closing'), 0)::DECIMAL(18, 2) AS closing_amount
FROM type_lines t LEFT JOIN owned o ON o.type_code = t.type_code AND product <> 'savings'
GROUP BY ALL
