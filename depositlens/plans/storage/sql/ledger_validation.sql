SELECT date_trunc('month', loaded_ts)::DATE AS load_month,
    CASE WHEN account_id IS NULL THEN 'no_account'
        WHEN txn_ts IS NULL OR txn_ts < DATE '1901-01-01' THEN 'no_time'
        WHEN currency IS NULL OR NOT regexp_full_match(currency, '[A-Z]{3}') THEN 'bad_currency'
        WHEN balance IS NULL THEN 'no_balance'
        ELSE 'ok' END AS verdict,
    count(*) AS row_count, count(DISTINCT account_id) AS account_count
FROM demand_ledger GROUP BY ALL
