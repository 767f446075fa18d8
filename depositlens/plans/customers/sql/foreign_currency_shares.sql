SELECT * EXCLUDE (total),
    ((foreign_amount * 10000000)::HUGEINT // nullif(total * 100, 0)::HUGEINT * 0.001)
        ::DECIMAL(18, 2) AS foreign_pct
FROM (
    SELECT customer_id, coalesce(sum(vnd) FILTER (currency = 'VND'), 0) AS vnd_amount,
        coalesce(sum(vnd) FILTER (currency IS DISTINCT FROM 'VND'), 0) AS foreign_amount,
        sum(vnd) AS total
    FROM closing_contracts WHERE customer_id IS NOT NULL GROUP BY ALL
)
