SELECT txn_ts::DATE AS txn_date, count(*) AS txn_count, count(DISTINCT account_id) AS account_count,
    coalesce(sum(balance), 0) AS balance_checksum
FROM (SELECT DISTINCT txn_id, account_id, currency, txn_ts, balance FROM demand_ledger)
GROUP BY ALL
