WITH points AS (
    SELECT account_id, currency, balance AS y,
        12 - date_diff('month', month_end, DATE '2024-06-30') AS x
    FROM month_ends JOIN demand_ledger ON txn_ts < month_end + 1
    WHERE x BETWEEN 1 AND 12
    QUALIFY row_number() OVER (
        PARTITION BY month_end, account_id, currency ORDER BY txn_ts DESC, balance DESC NULLS LAST
    ) = 1
)
SELECT account_id, currency, count(y)::INT AS point_count, regr_slope(y, x) AS monthly_slope,
    regr_intercept(y, x) + 18 * regr_slope(y, x) AS forecast_balance
FROM points GROUP BY ALL HAVING point_count >= 3
