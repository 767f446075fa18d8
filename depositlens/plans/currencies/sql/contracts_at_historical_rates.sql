SELECT product, contract_id, c.currency, rate_date, coalesce(vnd_rate, rate) AS used_rate,
    (amount::DECIMAL(38, 2) * used_rate)::DECIMAL(38, 2) AS amount_vnd
FROM contracts c LEFT JOIN fx_rates q
    ON q.currency = c.currency AND q.currency <> 'VND' AND rate_date <= start_date AND vnd_rate > 0
QUALIFY row_number() OVER (
    PARTITION BY product, contract_id ORDER BY rate_date DESC, quote_id DESC
) = 1
