SELECT account_id, coalesce(sum(vnd) FILTER (currency = 'VND'), 0) AS vnd_amount,
    coalesce(sum(vnd) FILTER (currency IS DISTINCT FROM 'VND'), 0) AS foreign_amount
FROM closing_balances GROUP BY ALL
