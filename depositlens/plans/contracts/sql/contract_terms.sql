SELECT product, contract_id, (maturity_date - start_date)::INT AS term_days, vnd AS amount_vnd
FROM contracts
