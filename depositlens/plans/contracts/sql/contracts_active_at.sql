SELECT * EXCLUDE (period_name, day, rate, vnd) FROM closing_contracts
