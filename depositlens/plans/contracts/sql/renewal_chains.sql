WITH RECURSIVE queued AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY product, customer_id, currency, start_date ORDER BY contract_id
        ) AS start_turn,
        row_number() OVER (
            PARTITION BY product, customer_id, currency, maturity_date ORDER BY contract_id
        ) AS end_turn
    FROM contracts WHERE start_date < maturity_date
),
links AS (
    SELECT n.product, n.contract_id, o.contract_id AS renewed_id
    FROM queued n JOIN queued o USING (product, customer_id, currency)
    WHERE n.start_date = o.maturity_date AND n.start_turn = o.end_turn
),
chains AS (
    SELECT product, contract_id, contract_id AS first_contract_id, 0 AS renewal_no, start_date
    FROM contracts ANTI JOIN links USING (product, contract_id)
    UNION ALL SELECT l.product, l.contract_id, first_contract_id, renewal_no + 1, start_date
    FROM chains c JOIN links l ON l.product = c.product AND l.renewed_id = c.contract_id
)
SELECT product, contract_id, first_contract_id, renewal_no,
    count(*) OVER (PARTITION BY product, first_contract_id)::INT AS chain_length,
    start_date AS chain_start
FROM chains
