WITH accounts AS (
    SELECT period_name, account_id, coalesce(sum(vnd), 0) AS total,
        CASE WHEN total <= 0 THEN 1 WHEN total < 10000000 THEN 2 WHEN total < 100000000 THEN 3
            WHEN total < 1000000000 THEN 4 ELSE 5 END AS band
    FROM balances WHERE account_id IS NOT NULL GROUP BY period_name, account_id
)
SELECT coalesce(o.band, 0) AS opening_band, c.band AS closing_band, count(*) AS account_count,
    coalesce(sum(o.total), 0) AS opening_vnd, sum(c.total) AS closing_vnd
FROM accounts c LEFT JOIN accounts o ON o.account_id = c.account_id AND o.period_name = 'opening'
WHERE c.period_name = 'closing' GROUP BY ALL
