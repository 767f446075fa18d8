SELECT txn_id, account_id, currency, balance, vnd AS balance_vnd, rate = 20000 AS at_fallback_rate
FROM ledger
