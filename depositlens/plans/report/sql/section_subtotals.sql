SELECT (grouping(product) + grouping(currency))::INT AS rollup_level, product, currency,
    coalesce(sum(vnd) FILTER (period_name = 'opening'), 0) AS opening_amount,
    coalesce(sum(vnd) FILTER (period_name = 'closing'), 0) AS closing_amount
FROM holdings GROUP BY ROLLUP (product, currency)
