WITH postings AS (
    SELECT account_id, currency, txn_ts, max(balance) AS balance
    FROM ledger WHERE txn_ts IS NOT NULL GROUP BY ALL
),
probes AS (
    SELECT * FROM term_deposits
    JOIN (SELECT DISTINCT customer_id, account_id FROM customers) USING (customer_id)
),
found AS (
    SELECT contract_id, count(*) AS accounts, coalesce(sum(balance), 0) AS prior_balance
    FROM probes c ASOF JOIN postings p
        ON p.account_id = c.account_id AND p.currency = c.currency
        AND c.start_date::TIMESTAMP > p.txn_ts
    GROUP BY ALL
)
SELECT contract_id, coalesce(accounts, 0) AS account_count, prior_balance,
    prior_balance >= amount AS covered
FROM term_deposits LEFT JOIN found USING (contract_id)
