WITH seen AS (
    SELECT * FROM month_ends CROSS JOIN (VALUES (true), (false)) views(is_first)
    JOIN ledger ON txn_ts < month_end + 1 AND (loaded_ts <= month_end + 1 OR NOT is_first)
    QUALIFY row_number() OVER (
        PARTITION BY month_end, is_first, account_id, currency
        ORDER BY txn_ts DESC, balance DESC NULLS LAST
    ) = 1
),
pairs AS (
    SELECT month_end, coalesce(sum(vnd) FILTER (is_first), 0) AS reported,
        coalesce(sum(vnd) FILTER (NOT is_first), 0) AS restated
    FROM seen GROUP BY month_end, account_id, currency
)
SELECT month_end, coalesce(sum(reported), 0) AS first_vnd,
    coalesce(sum(restated), 0) AS restated_vnd, restated_vnd - first_vnd AS difference_vnd,
    count(*) FILTER (reported <> restated) AS changed_count
FROM month_ends LEFT JOIN pairs USING (month_end) GROUP BY month_end
