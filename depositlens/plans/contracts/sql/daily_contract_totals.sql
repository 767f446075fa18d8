SELECT p.product, day AS report_date, count(contract_id) AS contract_count,
    count(DISTINCT customer_id) AS depositor_count,
    coalesce(sum(vnd) FILTER (currency = 'VND'), 0) AS vnd_amount,
    coalesce(sum(vnd) FILTER (currency IS DISTINCT FROM 'VND'), 0) AS foreign_amount
FROM contract_products p CROSS JOIN days
LEFT JOIN contracts c ON c.product = p.product AND start_date <= day AND day < maturity_date
GROUP BY ALL
