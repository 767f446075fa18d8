SELECT if(change_vnd > 0, 'up', 'down') AS direction,
    row_number() OVER (PARTITION BY direction ORDER BY abs(change_vnd) DESC, customer_id)::INT
        AS rank_no,
    *
FROM (
    SELECT customer_id, coalesce(sum(vnd) FILTER (period_name = 'opening'), 0) AS opening_vnd,
        coalesce(sum(vnd) FILTER (period_name = 'closing'), 0) AS closing_vnd,
        closing_vnd - opening_vnd AS change_vnd
    FROM held GROUP BY customer_id
)
WHERE change_vnd <> 0 QUALIFY rank_no <= 50
