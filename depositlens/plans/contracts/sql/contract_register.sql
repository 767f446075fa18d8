SELECT * EXCLUDE (rate, vnd) FROM contracts
