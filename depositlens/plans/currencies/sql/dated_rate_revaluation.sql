WITH in_force AS (
    SELECT * FROM periods JOIN fx_rates ON rate_date <= day AND vnd_rate > 0 AND currency <> 'VND'
    QUALIFY row_number() OVER (
        PARTITION BY day, currency ORDER BY rate_date DESC, quote_id DESC
    ) = 1
)
SELECT h.currency,
    coalesce(sum(amount) FILTER (h.period_name = 'opening'), 0) AS opening_units,
    coalesce(sum(amount) FILTER (h.period_name = 'closing'), 0) AS closing_units,
    max(coalesce(o.vnd_rate, rate)) AS opening_rate,
    max(coalesce(c.vnd_rate, rate)) AS closing_rate,
    (closing_units - opening_units) * opening_rate AS volume_effect,
    closing_units * (closing_rate - opening_rate) AS rate_effect
FROM holdings h
LEFT JOIN in_force o ON o.currency = h.currency AND o.period_name = 'opening'
LEFT JOIN in_force c ON c.currency = h.currency AND c.period_name = 'closing'
GROUP BY h.currency
