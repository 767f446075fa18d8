WITH usable AS (
    SELECT *,
        date_trunc('month', min(start_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM savings_deposits WHERE customer_id IS NOT NULL AND start_date < maturity_date
),
grid AS (
    SELECT cohort_month,
        last_day(unnest(generate_series(cohort_month, DATE '2024-12-01', INTERVAL 1 MONTH)))
            AS month_end
    FROM (SELECT DISTINCT cohort_month FROM usable)
)
SELECT cohort_month, month_end, count(DISTINCT customer_id) AS cohort_size,
    count(DISTINCT customer_id) FILTER (start_date <= month_end AND month_end < maturity_date)
        AS active_count,
    (active_count * 100000 // cohort_size * 0.001)::DECIMAL(18, 2) AS retained_pct
FROM grid JOIN usable USING (cohort_month) GROUP BY cohort_month, month_end
