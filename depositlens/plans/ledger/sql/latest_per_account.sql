SELECT account_id, currency, txn_ts, balance FROM last_rows WHERE period_name = 'closing'
