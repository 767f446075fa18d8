WITH requests AS (
    SELECT request_id, try_cast(opening_date AS DATE) AS opening,
        try_cast(closing_date AS DATE) AS closing
    FROM report_requests
    WHERE opening::VARCHAR = opening_date AND length(opening_date) = 10
        AND closing::VARCHAR = closing_date AND length(closing_date) = 10
),
asked AS (SELECT opening AS day FROM requests UNION SELECT closing FROM requests),
demand AS (
    SELECT * FROM asked JOIN ledger ON txn_ts < day + 1
    QUALIFY row_number() OVER (
        PARTITION BY day, account_id, currency ORDER BY txn_ts DESC, balance DESC NULLS LAST
    ) = 1
),
placed AS (SELECT * FROM asked JOIN contracts ON start_date <= day AND day < maturity_date),
organisations AS (SELECT * FROM customers JOIN enterprise_types USING (type_code)),
individuals AS (SELECT * FROM customers WHERE customer_kind = 'CN'),
counted AS (
    SELECT 1 AS section_no, day, vnd FROM demand
    UNION ALL SELECT 2, day, vnd FROM placed
    UNION ALL SELECT 3, day, vnd FROM organisations JOIN demand USING (account_id)
    UNION ALL SELECT 3, day, vnd FROM organisations JOIN placed USING (customer_id)
    WHERE product = 'term'
    UNION ALL SELECT 4, day, vnd FROM individuals JOIN demand USING (account_id)
    UNION ALL SELECT 4, day, vnd FROM individuals JOIN placed USING (customer_id)
    WHERE product = 'savings'
),
totals AS (SELECT section_no, day, sum(vnd) AS vnd FROM counted GROUP BY ALL)
SELECT request_id, section_no,
    coalesce(sum(vnd) FILTER (day = opening), 0)::DECIMAL(18, 2) AS opening_amount,
    coalesce(sum(vnd) FILTER (day = closing), 0)::DECIMAL(18, 2) AS closing_amount
FROM requests CROSS JOIN (VALUES (1), (2), (3), (4)) sections(section_no)
LEFT JOIN totals USING (section_no)
GROUP BY request_id, section_no
