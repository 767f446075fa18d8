SELECT customer_id, account_id, count(txn_id) AS row_count, count(DISTINCT txn_id) AS txn_count,
    count(DISTINCT txn_ts::DATE) AS active_days,
    min(txn_ts) AS first_txn_ts, max(txn_ts) AS last_txn_ts
FROM (SELECT DISTINCT customer_id, account_id FROM customers)
LEFT JOIN demand_ledger USING (account_id)
WHERE customer_id IS NOT NULL AND account_id IS NOT NULL
GROUP BY customer_id, account_id
