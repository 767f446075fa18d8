-- The relations that the checks of the jobs share, at the default dates and rates.
-- DuckDB divides decimals as doubles, so the checks take percentages by integer division instead.
WITH rates(currency, rate) AS (VALUES ('VND', 1), ('USD', 25000), ('EUR', 33000)),
periods(period_name, day) AS (
    VALUES ('opening', DATE '2023-12-31'), ('closing', DATE '2024-06-30')
),
days AS (SELECT DATE '2023-01-01' + range::INT AS day FROM range(731)),
month_ends AS (SELECT day AS month_end FROM days WHERE day = last_day(day)),
contract_products(product) AS (VALUES ('savings'), ('term')),
ledger AS (
    SELECT l.*, coalesce(r.rate, 20000) AS rate,
        balance::DECIMAL(38, 2) * coalesce(r.rate, 20000) AS vnd
    FROM demand_ledger l LEFT JOIN rates r USING (currency)
),
contracts AS (
    SELECT c.*, coalesce(r.rate, 20000) AS rate,
        amount::DECIMAL(38, 2) * coalesce(r.rate, 20000) AS vnd
    FROM (
        SELECT 'savings' AS product, * FROM savings_deposits
        UNION ALL SELECT 'term', * FROM term_deposits
    ) c LEFT JOIN rates r USING (currency)
),
balances AS (
    SELECT * FROM periods JOIN ledger ON txn_ts < day + 1
    QUALIFY row_number() OVER (
        PARTITION BY day, account_id, currency ORDER BY txn_ts DESC, balance DESC NULLS LAST
    ) = 1
),
midnight_balances AS (
    SELECT * FROM periods JOIN ledger ON txn_ts <= day
    QUALIFY row_number() OVER (
        PARTITION BY day, account_id, currency ORDER BY txn_ts DESC, balance DESC NULLS LAST
    ) = 1
),
last_rows AS (
    SELECT * FROM periods JOIN ledger ON txn_ts <= day
    QUALIFY row_number() OVER (
        PARTITION BY day, account_id
        ORDER BY txn_ts DESC, balance DESC NULLS LAST, currency DESC NULLS LAST
    ) = 1
),
active AS (SELECT * FROM periods JOIN contracts ON start_date <= day AND day < maturity_date),
holdings AS (
    SELECT period_name, 'demand' AS product, account_id AS holder_id, currency,
        balance AS amount, rate, vnd
    FROM balances
    UNION ALL SELECT period_name, product, customer_id, currency, amount, rate, vnd FROM active
),
closing_balances AS (SELECT * FROM balances WHERE period_name = 'closing'),
closing_contracts AS (SELECT * FROM active WHERE period_name = 'closing'),
closing_holdings AS (SELECT * FROM holdings WHERE period_name = 'closing'),
-- Each holding once per customer record that owns it.
owned AS (
    SELECT customer_kind, type_code, period_name, 'demand' AS product, vnd
    FROM customers JOIN balances USING (account_id)
    UNION ALL SELECT customer_kind, type_code, period_name, product, vnd
    FROM customers JOIN active USING (customer_id)
),
-- Each holding once per customer that owns it.
held AS (
    SELECT customer_id, period_name, 'demand' AS product, vnd
    FROM (SELECT DISTINCT customer_id, account_id FROM customers WHERE customer_id IS NOT NULL)
    JOIN balances USING (account_id)
    UNION ALL SELECT customer_id, period_name, product, vnd FROM active
    WHERE customer_id IN (SELECT customer_id FROM customers)
),
typed_customers AS (
    SELECT DISTINCT type_code, customer_id FROM customers JOIN enterprise_types USING (type_code)
),
type_lines AS (
    SELECT *, concat('III.', type_id, ' ', type_name) AS item,
        row_number() OVER (ORDER BY type_id, type_code, type_name)::INT AS place
    FROM enterprise_types
)
