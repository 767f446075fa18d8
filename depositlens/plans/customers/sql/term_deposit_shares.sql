WITH placed AS (SELECT * FROM closing_contracts WHERE product = 'term')
SELECT type_code, customer_id, coalesce(sum(vnd), 0) AS term_vnd,
    sum(term_vnd) OVER (PARTITION BY type_code) AS type_total_vnd,
    100 * term_vnd::DOUBLE / nullif(type_total_vnd, 0) AS type_pct,
    100 * term_vnd::DOUBLE / (SELECT nullif(sum(vnd), 0) FROM placed) AS book_pct
FROM typed_customers JOIN placed USING (customer_id) GROUP BY type_code, customer_id
