SELECT currency, r.rate::DECIMAL(18, 2) AS vnd_rate, count(product) AS holding_count,
    coalesce(sum(amount), 0) AS units, coalesce(sum(vnd), 0) AS amount_vnd
FROM rates r LEFT JOIN closing_holdings USING (currency) GROUP BY ALL
