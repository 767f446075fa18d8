SELECT 'demand' AS product, currency FROM ledger UNION SELECT product, currency FROM contracts
