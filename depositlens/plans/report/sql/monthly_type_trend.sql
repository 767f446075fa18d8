WITH monthly_balances AS (
    SELECT * FROM month_ends JOIN ledger ON txn_ts < month_end + 1
    QUALIFY row_number() OVER (
        PARTITION BY month_end, account_id, currency ORDER BY txn_ts DESC, balance DESC NULLS LAST
    ) = 1
),
demand AS (
    SELECT type_code, month_end, sum(vnd) AS vnd
    FROM customers JOIN monthly_balances USING (account_id) GROUP BY ALL
),
placed AS (
    SELECT type_code, month_end, sum(vnd) AS vnd
    FROM customers JOIN contracts USING (customer_id)
    JOIN month_ends ON start_date <= month_end AND month_end < maturity_date
    WHERE product = 'term' GROUP BY ALL
),
series AS (
    SELECT type_code, month_end,
        coalesce(demand.vnd, 0) AS demand_vnd, coalesce(placed.vnd, 0) AS term_vnd,
        demand_vnd + term_vnd AS total,
        lag(total) OVER (PARTITION BY type_code ORDER BY month_end) AS earlier
    FROM (SELECT DISTINCT type_code FROM enterprise_types WHERE type_code IS NOT NULL)
    CROSS JOIN month_ends
    LEFT JOIN demand USING (type_code, month_end)
    LEFT JOIN placed USING (type_code, month_end)
)
SELECT type_code, month_end, demand_vnd, term_vnd,
    (((total - earlier) * 10000000)::HUGEINT // nullif(earlier * 100, 0)::HUGEINT * 0.001)
        ::DECIMAL(18, 2) AS growth_pct
FROM series
