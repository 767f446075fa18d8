SELECT product, customer_kind, type_code, count(*) AS contract_count,
    coalesce(sum(vnd), 0) AS amount_vnd
FROM closing_contracts
LEFT JOIN (SELECT DISTINCT customer_id, customer_kind, type_code FROM customers) USING (customer_id)
GROUP BY ALL
