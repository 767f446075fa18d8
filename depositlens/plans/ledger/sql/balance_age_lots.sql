WITH levels AS (
    SELECT account_id, currency, txn_ts, greatest(coalesce(max(balance), 0), 0) AS amount
    FROM demand_ledger WHERE txn_ts < DATE '2024-06-30' + 1 GROUP BY ALL
),
moves AS (
    SELECT *, amount - lag(amount, 1, 0) OVER (
        PARTITION BY account_id, currency ORDER BY txn_ts
    ) AS change
    FROM levels
),
-- All that was ever spent comes out of the oldest lots.
lots AS (
    SELECT *, sum(greatest(change, 0)) OVER (PARTITION BY account_id, currency ORDER BY txn_ts)
        + sum(least(change, 0)) OVER (PARTITION BY account_id, currency) AS unspent
    FROM moves
)
SELECT account_id, currency, txn_ts AS received_ts,
    (DATE '2024-06-30' - txn_ts::DATE)::INT AS age_days,
    change::DECIMAL(18, 2) AS received_amount,
    least(change, unspent)::DECIMAL(18, 2) AS remaining_amount
FROM lots WHERE change > 0 AND unspent > 0
