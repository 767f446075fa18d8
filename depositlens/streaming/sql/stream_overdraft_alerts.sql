WITH postings AS (
    SELECT account_id, currency, txn_ts, max(balance) AS balance FROM demand_ledger
    WHERE account_id IS NOT NULL AND txn_ts IS NOT NULL AND balance IS NOT NULL GROUP BY ALL
),
spells AS (
    SELECT account_id, currency, txn_ts AS overdrawn_since, txn_ts + INTERVAL 30 DAY AS alert_ts,
        min(txn_ts) FILTER (balance >= 0) OVER (
            PARTITION BY account_id, currency ORDER BY txn_ts DESC
        ) AS cleared_ts
    FROM postings
    QUALIFY balance < 0
        AND lag(balance, 1, 0) OVER (PARTITION BY account_id, currency ORDER BY txn_ts) >= 0
)
SELECT s.account_id, s.currency, overdrawn_since, alert_ts,
    arg_max(balance, txn_ts) AS alert_balance, cleared_ts
FROM spells s JOIN postings p
    ON p.account_id = s.account_id AND p.currency IS NOT DISTINCT FROM s.currency
WHERE txn_ts <= alert_ts AND alert_ts <= (SELECT max(txn_ts) FROM postings)
    AND (cleared_ts IS NULL OR cleared_ts > alert_ts)
GROUP BY ALL
