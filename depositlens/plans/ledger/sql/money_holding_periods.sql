WITH levels AS (
    SELECT account_id, currency, txn_ts, greatest(coalesce(max(balance), 0), 0) AS amount
    FROM demand_ledger WHERE txn_ts < DATE '2024-06-30' + 1 GROUP BY ALL
    -- What is left at the date goes in a last fall that has no time.
    UNION ALL SELECT DISTINCT account_id, currency, NULL, 0 FROM demand_ledger
),
moves AS (
    SELECT *, amount - lag(amount, 1, 0) OVER (
        PARTITION BY account_id, currency ORDER BY txn_ts NULLS LAST
    ) AS change
    FROM levels
),
spans AS (
    SELECT *, sum(abs(change)) OVER (
        PARTITION BY account_id, currency, change > 0 ORDER BY txn_ts NULLS LAST
    ) AS high, high - abs(change) AS low
    FROM moves WHERE change <> 0
)
SELECT r.account_id, r.currency, r.txn_ts AS received_ts, f.txn_ts AS spent_ts,
    (coalesce(f.txn_ts::DATE, DATE '2024-06-30') - r.txn_ts::DATE)::INT AS days_held,
    (least(r.high, f.high) - greatest(r.low, f.low))::DECIMAL(18, 2) AS amount
FROM spans r JOIN spans f
    ON r.account_id IS NOT DISTINCT FROM f.account_id AND r.currency IS NOT DISTINCT FROM f.currency
WHERE r.change > 0 AND f.change < 0 AND r.low < f.high AND f.low < r.high
