SELECT 'demand_ledger' AS table_name, count(*) AS row_count,
    (SELECT count(*) FROM demand_ledger WHERE COLUMNS(*) IS NOT NULL) AS complete_count
FROM demand_ledger
UNION ALL SELECT 'savings_deposits', count(*),
    (SELECT count(*) FROM savings_deposits WHERE COLUMNS(*) IS NOT NULL)
FROM savings_deposits
UNION ALL SELECT 'term_deposits', count(*),
    (SELECT count(*) FROM term_deposits WHERE COLUMNS(*) IS NOT NULL)
FROM term_deposits
UNION ALL SELECT 'customers', count(*),
    (SELECT count(*) FROM customers WHERE COLUMNS(*) IS NOT NULL)
FROM customers
UNION ALL SELECT 'enterprise_types', count(*),
    (SELECT count(*) FROM enterprise_types WHERE COLUMNS(*) IS NOT NULL)
FROM enterprise_types
