SELECT account_id, count(*) AS row_count, min(txn_ts) AS first_txn_ts, max(txn_ts) AS last_txn_ts,
    DATE '2023-12-31' AS after_date, DATE '2024-06-30' AS through_date
FROM ledger WHERE txn_ts::DATE BETWEEN DATE '2023-12-31' + 1 AND DATE '2024-06-30'
GROUP BY account_id
