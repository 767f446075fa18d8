-- Among equal rows the earliest load is taken, so a later one wins only if it is really newer.
SELECT account_id, currency, txn_ts, balance,
    CASE WHEN min(loaded_ts) OVER (PARTITION BY account_id, currency) >= DATE '2024-06-30' + 1
        THEN 'inserted'
        WHEN loaded_ts >= DATE '2024-06-30' + 1 THEN 'updated'
        ELSE 'kept' END AS merge_action
FROM demand_ledger WHERE txn_ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY account_id, currency ORDER BY txn_ts DESC, balance DESC NULLS LAST, loaded_ts
) = 1
