WITH tied AS (
    SELECT * FROM periods JOIN ledger ON txn_ts < day + 1
    QUALIFY rank() OVER (PARTITION BY day, account_id, currency ORDER BY txn_ts DESC) = 1
),
picks AS (
    SELECT day, 'demand' AS product, account_id, NULL::VARCHAR AS customer_id, currency,
        first(vnd ORDER BY txn_id DESC, balance DESC NULLS LAST) AS by_sequence,
        min(coalesce(vnd, 0)) AS low, max(coalesce(vnd, 0)) AS high
    FROM tied
    GROUP BY day, account_id, currency
    UNION ALL SELECT day, product, NULL, customer_id, currency, vnd, vnd, vnd FROM active
),
claimed AS (
    SELECT p.*, customer_kind, type_code FROM picks p JOIN customers USING (account_id)
    UNION ALL SELECT p.*, customer_kind, type_code FROM picks p JOIN customers USING (customer_id)
),
form AS (SELECT 8 + count(*) AS last_line FROM type_lines),
-- Each amount on its detail line and on that line's header.
entries AS (
    SELECT day, by_sequence, low, high,
        if(product = 'demand', 1, 4) + unnest([0, if(currency = 'VND', 1, 2)]) AS line_no
    FROM picks
    UNION ALL SELECT day, by_sequence, low, high, unnest([7, 7 + place])
    FROM claimed JOIN type_lines USING (type_code) WHERE product <> 'savings'
    UNION ALL SELECT day, by_sequence, low, high, last_line
    FROM claimed, form WHERE product <> 'term' AND customer_kind = 'CN'
    UNION ALL SELECT day, 0, 0, 0, unnest(generate_series(1, last_line)) FROM periods, form
)
SELECT day AS report_date, line_no::INT AS line_no,
    sum(by_sequence)::DECIMAL(38, 2) AS sequence_vnd,
    sum(low)::DECIMAL(38, 2) AS low_vnd, sum(high)::DECIMAL(38, 2) AS high_vnd
FROM entries
GROUP BY ALL
