WITH marked AS (
    SELECT account_id, txn_ts, count(DISTINCT txn_id) AS transactions,
        txn_ts > lag(txn_ts) OVER (PARTITION BY account_id ORDER BY txn_ts) + INTERVAL 30 MINUTE
            AS follows_pause
    FROM demand_ledger WHERE account_id IS NOT NULL AND txn_ts IS NOT NULL
    GROUP BY account_id, txn_ts
),
numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY account_id ORDER BY txn_ts) AS n
    FROM marked
)
SELECT account_id, min(txn_ts) AS burst_start, max(txn_ts) AS burst_end,
    sum(transactions)::BIGINT AS txn_count
FROM numbered GROUP BY account_id, n
