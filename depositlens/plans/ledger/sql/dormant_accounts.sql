SELECT *,
    (SELECT count(DISTINCT customer_id) FROM customers c WHERE c.account_id = a.account_id)
        AS holder_count
FROM (
    SELECT account_id, max(txn_ts) AS last_txn_ts,
        (DATE '2024-06-30' - last_txn_ts::DATE)::INT AS idle_days, sum(vnd) AS balance_vnd
    FROM closing_balances WHERE account_id IS NOT NULL GROUP BY account_id
) a
WHERE idle_days >= 180 AND balance_vnd > 0
