WITH found AS (
    SELECT customer_name, count(*) AS names,
        first(type_name ORDER BY length(type_name) DESC, type_name) AS best_name
    FROM (SELECT DISTINCT customer_name FROM customers)
    JOIN (SELECT DISTINCT type_name FROM enterprise_types)
        ON customer_name LIKE '%' || type_name || '%'
    GROUP BY ALL
)
SELECT customer_id, account_id, type_code, coalesce(names, 0) AS match_count, best_name,
    EXISTS (
        SELECT 1 FROM enterprise_types t WHERE t.type_name = best_name AND t.type_code = c.type_code
    ) AS agrees
FROM customers c LEFT JOIN found USING (customer_name)
