WITH records AS (
    SELECT *, customer_kind IS NOT DISTINCT FROM 'CN' AS individual,
        EXISTS (SELECT 1 FROM enterprise_types t WHERE t.type_code = c.type_code) AS typed
    FROM customers c WHERE customer_id IS NOT NULL
),
faults AS (
    SELECT customer_id, 'no_id' AS fault FROM customers WHERE customer_id IS NULL
    UNION ALL SELECT customer_id, 'repeated_id' FROM records
    QUALIFY count(*) OVER (PARTITION BY customer_id) > 1
    UNION ALL SELECT customer_id, 'conflicting_class' FROM records r
    SEMI JOIN records o ON o.customer_id = r.customer_id AND (
        o.customer_kind IS DISTINCT FROM r.customer_kind OR o.type_code IS DISTINCT FROM r.type_code
    )
    UNION ALL SELECT customer_id, 'shared_account' FROM records r
    SEMI JOIN records o ON o.account_id = r.account_id AND o.customer_id <> r.customer_id
    UNION ALL SELECT customer_id, 'unknown_type' FROM records
    WHERE type_code IS NOT NULL AND NOT typed
    UNION ALL SELECT customer_id, 'both_sections' FROM records WHERE typed AND individual
    UNION ALL SELECT customer_id, 'no_section' FROM records WHERE NOT typed AND NOT individual
)
SELECT customer_id, fault, count(*) AS row_count FROM faults GROUP BY ALL
