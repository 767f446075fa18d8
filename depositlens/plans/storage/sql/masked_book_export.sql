SELECT table_name, column_name, sha256('test-book:' || column_name || ':' || id) AS token,
    count(*) AS row_count,
    CASE WHEN table_name <> 'customers' THEN coalesce(sum(amount), 0) END AS amount_sum
FROM (
    SELECT 'demand_ledger', 'account_id', account_id, balance FROM demand_ledger
    UNION ALL SELECT 'savings_deposits', 'customer_id', customer_id, amount FROM savings_deposits
    UNION ALL SELECT 'term_deposits', 'customer_id', customer_id, amount FROM term_deposits
    UNION ALL SELECT 'customers', 'customer_id', customer_id, NULL FROM customers
    UNION ALL SELECT 'customers', 'account_id', account_id, NULL FROM customers
) ids(table_name, column_name, id, amount)
GROUP BY table_name, column_name, id
