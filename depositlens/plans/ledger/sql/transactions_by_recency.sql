SELECT account_id,
    row_number() OVER (
        PARTITION BY account_id
        ORDER BY txn_ts DESC NULLS LAST, balance DESC NULLS LAST, currency DESC NULLS LAST,
            txn_id DESC
    ) AS recency,
    txn_id, currency, txn_ts, balance
FROM demand_ledger
