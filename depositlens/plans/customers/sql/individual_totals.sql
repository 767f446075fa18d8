SELECT customer_id, account_id, savings_vnd, demand_vnd,
    savings_vnd + coalesce(demand_vnd, 0) AS total_vnd
FROM ($customers_with_savings)
LEFT JOIN (
    SELECT account_id, coalesce(sum(vnd), 0) AS demand_vnd FROM closing_balances GROUP BY ALL
) USING (account_id)
WHERE customer_kind = 'CN'
