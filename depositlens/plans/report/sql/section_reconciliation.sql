WITH records AS (
    SELECT *, (customer_kind IS NOT DISTINCT FROM 'CN')::INT AS individual,
        (SELECT count(*) FROM enterprise_types t WHERE t.type_code = c.type_code) AS types
    FROM customers c
),
owners AS (
    SELECT 'demand' AS product, account_id AS holder_id, types + individual AS times FROM records
    UNION ALL SELECT 'savings', customer_id, individual FROM records
    UNION ALL SELECT 'term', customer_id, types FROM records
),
counted AS (
    SELECT *, (
        SELECT coalesce(sum(times), 0)::BIGINT FROM owners o
        WHERE o.product = h.product AND o.holder_id = h.holder_id
    ) AS times_counted
    FROM closing_holdings h
)
SELECT product, times_counted, count(*) AS holding_count, coalesce(sum(vnd), 0) AS amount_vnd,
    amount_vnd * (times_counted - 1) AS gap_vnd
FROM counted GROUP BY product, times_counted
