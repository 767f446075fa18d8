SELECT account_id, currency, txn_ts,
    count(DISTINCT balance) + max((balance IS NULL)::INT) AS balance_count,
    min(balance) AS low_balance, max(balance) AS high_balance,
    first(balance ORDER BY txn_id DESC, balance DESC NULLS LAST) AS sequence_balance
FROM (
    SELECT * FROM ledger WHERE txn_ts < DATE '2024-06-30' + 1
    QUALIFY txn_ts = max(txn_ts) OVER (PARTITION BY account_id, currency)
)
GROUP BY ALL HAVING balance_count > 1
