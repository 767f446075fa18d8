WITH items AS (
    SELECT day, 'demand' AS product, account_id, NULL::BIGINT AS contract_id,
        NULL::VARCHAR AS customer_id, currency, vnd
    FROM balances
    UNION ALL SELECT day, product, NULL, contract_id, customer_id, currency, vnd FROM active
),
claimed AS (
    SELECT i.*, customer_kind, type_code FROM items i JOIN customers USING (account_id)
    UNION ALL SELECT i.*, customer_kind, type_code FROM items i JOIN customers USING (customer_id)
),
entries AS (
    SELECT *, if(product = 'demand', 'I.', 'II.') || if(currency = 'VND', '1', '2') AS line_code
    FROM items
    UNION ALL BY NAME SELECT *, 'III.' || type_code AS line_code FROM claimed
    WHERE product <> 'savings' AND type_code IN (SELECT type_code FROM enterprise_types)
    UNION ALL BY NAME SELECT *, 'IV' AS line_code FROM claimed
    WHERE product <> 'term' AND customer_kind = 'CN'
)
SELECT day AS report_date, line_code, product, account_id, contract_id, currency,
    count(*) AS times_counted, coalesce(sum(vnd), 0)::DECIMAL(38, 2) AS amount_vnd
FROM entries
GROUP BY ALL
