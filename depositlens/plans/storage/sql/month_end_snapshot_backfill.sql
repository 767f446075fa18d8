SELECT month_end, currency, count(*) AS pair_count,
    count(*) FILTER (txn_ts < date_trunc('month', month_end)) AS carried_count,
    count(*) - count(balance) AS null_count, coalesce(sum(balance), 0) AS balance_sum
FROM (
    SELECT * FROM month_ends JOIN demand_ledger ON txn_ts < month_end + 1
    QUALIFY row_number() OVER (
        PARTITION BY month_end, account_id, currency ORDER BY txn_ts DESC, balance DESC NULLS LAST
    ) = 1
)
GROUP BY month_end, currency
