WITH found AS (
    SELECT customer_name,
        first(type_code ORDER BY length(type_name) DESC, type_name, type_code) AS best_code
    FROM (SELECT DISTINCT customer_name FROM customers)
    JOIN enterprise_types ON customer_name LIKE '%' || type_name || '%'
    WHERE type_code IS NOT NULL
    GROUP BY ALL
),
records AS (
    SELECT *, customer_kind = 'DN'
        AND NOT EXISTS (SELECT 1 FROM enterprise_types t WHERE t.type_code = c.type_code) AS is_target
    FROM customers c
)
SELECT customer_id, account_id, customer_kind, type_code AS old_type_code,
    if(is_target, best_code, type_code) AS type_code,
    if(is_target, if(best_code IS NULL, 'unmatched', 'filled'), 'kept') AS outcome
FROM records LEFT JOIN found USING (customer_name)
