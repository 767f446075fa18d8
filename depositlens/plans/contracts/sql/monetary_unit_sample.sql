SELECT *,
    (floor(running_vnd)::HUGEINT // 1000000000
        - floor(running_vnd - amount_vnd)::HUGEINT // 1000000000)::BIGINT AS hit_count
FROM (
    SELECT product, contract_id, vnd AS amount_vnd,
        sum(vnd) OVER (ORDER BY product, contract_id) AS running_vnd
    FROM closing_contracts WHERE amount > 0
)
WHERE hit_count > 0
