WITH disposed AS (
    SELECT *, CASE
        WHEN txn_ts IS NULL THEN 'undated'
        WHEN txn_ts >= DATE '2023-12-31' THEN 'current'
        WHEN txn_ts = max(txn_ts) FILTER (txn_ts < DATE '2023-12-31')
            OVER (PARTITION BY account_id, currency) THEN 'carried'
        ELSE 'archived'
    END AS disposition
    FROM demand_ledger
)
SELECT disposition, date_trunc('month', txn_ts)::DATE AS txn_month, currency,
    count(*) AS row_count, count(DISTINCT account_id) AS account_count,
    coalesce(sum(balance), 0)::DECIMAL(38, 2) AS balance_checksum
FROM disposed
GROUP BY ALL
