SELECT * FROM demand_ledger WHERE txn_ts < DATE '2024-06-30' + 1
