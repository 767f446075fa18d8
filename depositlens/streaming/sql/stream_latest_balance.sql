SELECT account_id, currency, txn_ts, balance FROM demand_ledger WHERE txn_ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY account_id, currency ORDER BY txn_ts DESC, balance DESC NULLS LAST
) = 1
