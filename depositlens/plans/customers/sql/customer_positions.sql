SELECT c.customer_id, account_count,
    coalesce(sum(vnd) FILTER (product = 'demand'), 0) AS demand_vnd,
    coalesce(sum(vnd) FILTER (product = 'savings'), 0) AS savings_vnd,
    coalesce(sum(vnd) FILTER (product = 'term'), 0) AS term_vnd,
    coalesce(sum(vnd), 0) AS total_vnd
FROM (
    SELECT customer_id, count(DISTINCT account_id) AS account_count
    FROM customers WHERE customer_id IS NOT NULL GROUP BY ALL
) c
LEFT JOIN held h ON h.customer_id = c.customer_id AND period_name = 'closing'
GROUP BY ALL
