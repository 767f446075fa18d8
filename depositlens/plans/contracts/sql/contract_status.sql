SELECT product, contract_id,
    CASE WHEN start_date IS NULL OR maturity_date IS NULL THEN 'undated'
        WHEN maturity_date <= start_date THEN 'never_active'
        WHEN start_date > DATE '2024-06-30' THEN 'not_started'
        WHEN maturity_date <= DATE '2024-06-30' THEN 'matured'
        ELSE 'active' END AS status
FROM contracts
