SELECT currency, coalesce(sum(vnd) FILTER (product = 'savings'), 0) AS savings_vnd,
    coalesce(sum(vnd) FILTER (product = 'term'), 0) AS term_vnd, savings_vnd + term_vnd AS total_vnd
FROM closing_contracts GROUP BY currency
