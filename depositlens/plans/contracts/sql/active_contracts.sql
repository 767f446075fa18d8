SELECT product, contract_id, customer_id, currency, vnd AS amount_vnd,
    bool_or(period_name = 'opening') AS at_opening, bool_or(period_name = 'closing') AS at_closing
FROM active GROUP BY ALL
