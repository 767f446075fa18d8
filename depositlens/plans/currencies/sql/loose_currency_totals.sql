WITH cleaned AS (
    SELECT account_id, txn_ts, balance,
        translate(rtrim(currency, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            AS currency
    FROM demand_ledger WHERE txn_ts < DATE '2024-06-30' + 1
),
latest AS (
    SELECT * FROM cleaned
    QUALIFY row_number() OVER (
        PARTITION BY account_id, currency ORDER BY txn_ts DESC, balance DESC NULLS LAST
    ) = 1
)
SELECT currency, count(*) AS pair_count, coalesce(sum(balance), 0) AS balance_sum,
    balance_sum * coalesce(rate, 20000) AS amount_vnd
FROM latest LEFT JOIN rates USING (currency) GROUP BY currency, rate
