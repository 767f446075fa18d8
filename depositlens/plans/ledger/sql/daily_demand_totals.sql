WITH postings AS (
    SELECT dense_rank() OVER (ORDER BY account_id, currency) AS pair_no, currency, txn_ts,
        max(vnd) AS vnd
    FROM ledger WHERE txn_ts IS NOT NULL GROUP BY account_id, currency, txn_ts
),
daily AS (
    SELECT day, currency, vnd
    FROM (SELECT * FROM (SELECT DISTINCT pair_no FROM postings), days) g
    ASOF JOIN postings p ON p.pair_no = g.pair_no AND (g.day + 1)::TIMESTAMP > p.txn_ts
)
SELECT day AS report_date, coalesce(sum(vnd) FILTER (currency = 'VND'), 0) AS vnd_amount,
    coalesce(sum(vnd) FILTER (currency IS DISTINCT FROM 'VND'), 0) AS foreign_amount,
    count(*) FILTER (vnd > 0) AS funded_count
FROM days LEFT JOIN daily USING (day) GROUP BY ALL
