SELECT customer_id, count(*) AS contract_count, coalesce(sum(vnd), 0) AS amount_vnd
FROM closing_contracts GROUP BY ALL
