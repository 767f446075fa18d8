SELECT account_id, coalesce(sum(vnd), 0) AS demand_vnd,
    round(demand_vnd)::DECIMAL(18, 0) AS whole_vnd,
    (whole_vnd - demand_vnd)::DECIMAL(18, 2) AS rounding_vnd
FROM closing_balances GROUP BY account_id
