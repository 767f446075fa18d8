WITH postings AS (
    SELECT account_id, currency, txn_ts, max(balance) AS balance
    FROM ledger WHERE txn_ts IS NOT NULL GROUP BY ALL
),
run_starts AS (
    SELECT * FROM postings
    WINDOW pair AS (PARTITION BY account_id, currency ORDER BY txn_ts)
    QUALIFY row_number() OVER pair = 1 OR balance IS DISTINCT FROM lag(balance) OVER pair
)
SELECT account_id, currency, txn_ts AS valid_from,
    lead(txn_ts) OVER (PARTITION BY account_id, currency ORDER BY txn_ts) AS valid_to, balance
FROM run_starts
