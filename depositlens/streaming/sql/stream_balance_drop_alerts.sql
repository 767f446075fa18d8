SELECT account_id, currency, txn_ts,
    lag(balance) OVER (PARTITION BY account_id, currency ORDER BY txn_ts) AS previous_balance,
    balance, (previous_balance::DECIMAL(38, 2) - balance) * rate AS drop_vnd
FROM (
    SELECT account_id, currency, rate, txn_ts, max(balance) AS balance FROM ledger
    WHERE account_id IS NOT NULL AND txn_ts IS NOT NULL AND balance IS NOT NULL GROUP BY ALL
)
QUALIFY previous_balance > 0 AND 2 * balance::DECIMAL(38, 2) <= previous_balance
    AND drop_vnd >= 100000000
