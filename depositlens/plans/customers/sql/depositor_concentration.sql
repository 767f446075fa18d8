WITH ranked AS (
    SELECT total_vnd,
        (100 * (row_number() OVER (ORDER BY total_vnd DESC) - 1) // count(*) OVER () + 1)::INT
            AS percentile_no
    FROM ($customer_positions) WHERE total_vnd > 0
),
curve AS (
    SELECT percentile_no, count(*) AS customer_count, sum(total_vnd) AS amount_vnd,
        min(total_vnd) AS smallest_vnd, sum(amount_vnd) OVER (ORDER BY percentile_no) AS so_far,
        sum(amount_vnd) OVER () AS total
    FROM ranked GROUP BY percentile_no
)
SELECT percentile_no, customer_count, amount_vnd, smallest_vnd,
    ((so_far * 10000000)::HUGEINT // nullif(total * 100, 0)::HUGEINT * 0.001)
        ::DECIMAL(18, 2) AS cumulative_pct
FROM curve
