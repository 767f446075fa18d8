SELECT account_id, currency, txn_ts, max(balance)::DECIMAL(38, 2) AS balance,
    lag(max(balance)) OVER (PARTITION BY account_id, currency ORDER BY txn_ts) AS previous
FROM demand_ledger
WHERE account_id IS NOT NULL AND txn_ts IS NOT NULL AND balance IS NOT NULL
GROUP BY account_id, currency, txn_ts
