WITH buckets(bucket_no, above, through) AS (
    VALUES (1, 0, 7), (2, 7, 30), (3, 30, 90), (4, 90, 180), (5, 180, 365), (6, 365, 9999999)
)
SELECT p.product, bucket_no, count(contract_id) AS contract_count,
    coalesce(sum(vnd) FILTER (currency = 'VND'), 0) AS vnd_amount,
    coalesce(sum(vnd) FILTER (currency IS DISTINCT FROM 'VND'), 0) AS foreign_amount,
    coalesce(sum(sum(vnd)) OVER (PARTITION BY p.product ORDER BY bucket_no), 0) AS due_by_then
FROM contract_products p CROSS JOIN buckets
LEFT JOIN closing_contracts c
    ON c.product = p.product AND maturity_date - day > above AND maturity_date - day <= through
GROUP BY p.product, bucket_no
