WITH postings AS (
    SELECT dense_rank() OVER (ORDER BY account_id, currency) AS pair_no, account_id, currency,
        txn_ts, max(balance) AS balance
    FROM ledger WHERE txn_ts < DATE '2024-06-30' + 1 GROUP BY account_id, currency, txn_ts
),
grid AS (
    SELECT * FROM (SELECT DISTINCT pair_no, account_id, currency FROM postings), days
    WHERE day BETWEEN DATE '2023-12-31' + 1 AND DATE '2024-06-30'
),
daily AS (
    SELECT g.account_id, g.currency, coalesce(balance, 0) AS balance
    FROM grid g ASOF LEFT JOIN postings p
        ON p.pair_no = g.pair_no AND (g.day + 1)::TIMESTAMP > p.txn_ts
)
SELECT account_id, currency,
    ((sum(balance) * 1000)::HUGEINT // count(*) * 0.001)::DECIMAL(18, 2) AS average_balance,
    min(balance) AS lowest_balance, max(balance) AS highest_balance,
    count(*) FILTER (balance < 0)::INT AS overdrawn_days
FROM daily GROUP BY ALL
