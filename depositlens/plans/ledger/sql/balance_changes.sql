SELECT c.account_id, c.currency,
    coalesce(o.balance, 0) AS opening_balance, coalesce(c.balance, 0) AS closing_balance,
    coalesce(c.vnd, 0) - coalesce(o.vnd, 0) AS change_vnd,
    CASE WHEN o.txn_ts IS NULL THEN 'new' WHEN change_vnd > 0 THEN 'up'
        WHEN change_vnd < 0 THEN 'down' ELSE 'same' END AS movement
FROM closing_balances c LEFT JOIN balances o ON o.period_name = 'opening'
    AND o.account_id IS NOT DISTINCT FROM c.account_id
    AND o.currency IS NOT DISTINCT FROM c.currency
