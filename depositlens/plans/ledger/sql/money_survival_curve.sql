WITH ages AS (
    SELECT currency, days_held, sum(amount) AS ended,
        sum(if(spent_ts IS NULL, 0, amount))::DECIMAL(38, 2) AS spent
    FROM ($money_holding_periods) GROUP BY currency, days_held
),
exposed AS (
    SELECT *, sum(ended) OVER (PARTITION BY currency ORDER BY days_held DESC) AS reached FROM ages
)
SELECT currency, days_held, reached::DECIMAL(38, 2) AS reached, spent,
    100 * product(1 - spent::DOUBLE / reached::DOUBLE) OVER (
        PARTITION BY currency ORDER BY days_held
    ) AS staying_pct
FROM exposed
