SELECT e.day AS report_date, e.account_id, e.currency,
    coalesce(m.balance, 0) AS midnight_balance, coalesce(e.balance, 0) AS day_end_balance,
    coalesce(e.vnd, 0) - coalesce(m.vnd, 0) AS difference_vnd
FROM balances e LEFT JOIN midnight_balances m ON m.day = e.day
    AND m.account_id IS NOT DISTINCT FROM e.account_id
    AND m.currency IS NOT DISTINCT FROM e.currency
WHERE midnight_balance <> day_end_balance
