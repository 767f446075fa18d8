WITH cells AS (
    SELECT 'demand_ledger' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM demand_ledger)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'savings_deposits', * FROM (SELECT COLUMNS(*)::VARCHAR FROM savings_deposits)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'term_deposits', * FROM (SELECT COLUMNS(*)::VARCHAR FROM term_deposits)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'customers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM customers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'enterprise_types', * FROM (SELECT COLUMNS(*)::VARCHAR FROM enterprise_types)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(cells.column_name) AS row_count,
    row_count - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
    CASE WHEN column_name IN ('balance', 'amount')
        THEN coalesce(sum(try_cast(cell AS DECIMAL(18, 2))), 0) END AS amount_sum
FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
WHERE table_name
    IN ('demand_ledger', 'savings_deposits', 'term_deposits', 'customers', 'enterprise_types')
GROUP BY table_name, column_name
