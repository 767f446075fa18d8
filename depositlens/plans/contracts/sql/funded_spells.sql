WITH usable AS (
    SELECT * FROM contracts WHERE customer_id IS NOT NULL AND start_date < maturity_date
),
spell_starts AS (
    SELECT DISTINCT customer_id, start_date AS spell_start FROM usable u
    WHERE NOT EXISTS (
        SELECT 1 FROM usable e
        WHERE e.customer_id = u.customer_id
            AND e.start_date < u.start_date AND u.start_date <= e.maturity_date
    )
),
placed AS (
    SELECT u.*, spell_start FROM usable u
    ASOF JOIN spell_starts s ON s.customer_id = u.customer_id AND u.start_date >= s.spell_start
),
turning_days AS (
    SELECT DISTINCT customer_id, unnest([start_date, maturity_date]) AS day FROM usable
),
levels AS (
    SELECT customer_id, spell_start, day, coalesce(sum(vnd), 0) AS vnd
    FROM placed JOIN turning_days USING (customer_id)
    WHERE start_date <= day AND day < maturity_date GROUP BY ALL
)
SELECT customer_id, spell_start, max(maturity_date) AS spell_end, count(*) AS contract_count,
    peak_vnd
FROM placed
JOIN (SELECT customer_id, spell_start, max(vnd) AS peak_vnd FROM levels GROUP BY ALL)
    USING (customer_id, spell_start)
GROUP BY ALL
