SELECT * EXCLUDE (rate, vnd) FROM contracts WHERE currency IN ('USD', 'EUR')
