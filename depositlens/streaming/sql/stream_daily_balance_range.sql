SELECT account_id, currency, txn_ts::DATE AS txn_date,
    first(balance ORDER BY txn_ts, balance DESC) AS first_balance,
    first(balance ORDER BY txn_ts DESC, balance DESC) AS last_balance,
    min(balance) AS low_balance, max(balance) AS high_balance
FROM demand_ledger WHERE txn_ts IS NOT NULL AND balance IS NOT NULL GROUP BY ALL
