SELECT * EXCLUDE (total),
    ((fallback_vnd * 10000000)::HUGEINT // nullif(total * 100, 0)::HUGEINT * 0.001)
        ::DECIMAL(18, 2) AS product_pct
FROM (
    SELECT product, currency, count(*) AS holding_count, coalesce(sum(amount), 0) AS par_vnd,
        par_vnd * 20000 AS fallback_vnd, sum(sum(vnd)) OVER (PARTITION BY product) AS total
    FROM closing_holdings GROUP BY product, currency
)
ANTI JOIN rates USING (currency)
