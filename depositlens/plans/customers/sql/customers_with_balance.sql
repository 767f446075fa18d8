SELECT customer_id, account_id, account.*
FROM customers c, LATERAL (
    SELECT count(*) AS currency_count, coalesce(sum(vnd), 0) AS demand_vnd,
        max(txn_ts) AS last_txn_ts
    FROM closing_balances b WHERE b.account_id = c.account_id
) account
