SELECT type_code, currency, count(contract_id) AS contract_count,
    count(DISTINCT customer_id) AS depositor_count, coalesce(sum(vnd), 0) AS amount_vnd
FROM (SELECT DISTINCT type_code FROM enterprise_types WHERE type_code IS NOT NULL) CROSS JOIN rates
LEFT JOIN (
    SELECT * FROM typed_customers JOIN closing_contracts USING (customer_id) WHERE product = 'term'
) USING (type_code, currency)
GROUP BY ALL
