SELECT product, currency, coalesce(sum(vnd), 0) AS amount_vnd,
    sum(amount_vnd) OVER () AS section_vnd,
    ((amount_vnd * 10000000)::HUGEINT // nullif(section_vnd * 100, 0)::HUGEINT * 0.001)
        ::DECIMAL(18, 2) AS section_pct
FROM closing_contracts GROUP BY product, currency
