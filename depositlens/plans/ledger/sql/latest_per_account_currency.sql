SELECT period_name, account_id, currency, txn_ts, balance FROM balances
