WITH postings AS (
    SELECT account_id, currency, txn_ts, coalesce(max(balance), 0) AS balance
    FROM ledger WHERE txn_ts IS NOT NULL GROUP BY ALL
),
moves AS (
    SELECT *, balance::DECIMAL(38, 2)
        - lag(balance, 1, 0) OVER (PARTITION BY account_id, currency ORDER BY txn_ts) AS movement
    FROM postings
)
SELECT account_id, currency, date_trunc('month', txn_ts)::DATE AS month_start,
    count(*) AS posting_count, sum(greatest(movement, 0)) AS inflow,
    sum(greatest(-movement, 0)) AS outflow, arg_max(balance, txn_ts) AS closing_balance
FROM moves GROUP BY ALL
