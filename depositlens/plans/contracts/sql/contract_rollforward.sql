WITH months AS (SELECT date_trunc('month', month_end)::DATE AS month_start, * FROM month_ends)
SELECT p.product, month_start,
    coalesce(sum(vnd) FILTER (start_date < month_start AND month_start <= maturity_date), 0)
        AS opening_vnd,
    coalesce(sum(vnd) FILTER (start_date BETWEEN month_start AND month_end), 0) AS placed_vnd,
    coalesce(sum(vnd) FILTER (maturity_date BETWEEN month_start AND month_end), 0) AS matured_vnd,
    coalesce(sum(vnd) FILTER (start_date <= month_end AND month_end < maturity_date), 0)
        AS closing_vnd
FROM contract_products p CROSS JOIN months
LEFT JOIN contracts c ON c.product = p.product AND start_date < maturity_date
GROUP BY p.product, month_start
