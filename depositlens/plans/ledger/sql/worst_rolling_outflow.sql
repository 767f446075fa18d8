WITH steps AS ($balance_steps),
windows AS (
    SELECT account_id, currency, CASE WHEN balance < previous THEN txn_ts END AS window_end,
        coalesce(sum(previous - balance) FILTER (balance < previous) OVER month, 0) AS outflow,
        count(*) FILTER (balance < previous) OVER month AS fall_count
    FROM steps
    WINDOW month AS (
        PARTITION BY account_id, currency ORDER BY epoch_us(txn_ts)
        RANGE 30 * 86400000000 - 1 PRECEDING
    )
)
SELECT account_id, currency, outflow AS worst_outflow, window_end, fall_count FROM windows
QUALIFY row_number() OVER (PARTITION BY account_id, currency ORDER BY outflow DESC, window_end) = 1
