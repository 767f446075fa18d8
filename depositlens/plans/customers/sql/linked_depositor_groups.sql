WITH RECURSIVE holders AS (
    SELECT DISTINCT customer_id, account_id FROM customers WHERE customer_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM holders a JOIN holders b USING (account_id)
),
reachable AS (
    SELECT customer_id, customer_id AS reached FROM holders
    UNION SELECT customer_id, other FROM reachable JOIN links ON one = reached
),
members AS (SELECT customer_id, min(reached) AS group_id FROM reachable GROUP BY ALL),
accounts AS (
    SELECT group_id, count(DISTINCT account_id) AS account_count,
        coalesce(sum(vnd), 0) AS group_demand_vnd
    FROM (SELECT DISTINCT group_id, account_id FROM members JOIN holders USING (customer_id))
    LEFT JOIN closing_balances USING (account_id) GROUP BY ALL
)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, account_count,
    group_demand_vnd
FROM members JOIN accounts USING (group_id)
