WITH details AS (
    SELECT 1 AS header_no, line_no, item, COLUMNS('_amount')::DECIMAL(38, 2)
    FROM ($demand_by_currency)
    UNION ALL SELECT 4, * FROM ($term_by_currency)
    UNION ALL SELECT 7, * FROM ($deposits_by_enterprise_type)
),
headers AS (
    SELECT header_no,
        coalesce(sum(opening_amount), 0) AS opening, coalesce(sum(closing_amount), 0) AS closing
    FROM (VALUES (1), (4), (7)) h(header_no) LEFT JOIN details USING (header_no)
    GROUP BY ALL
),
figures AS (
    SELECT header_no + line_no AS line_no,
        opening_amount,
        ((opening_amount * 10000000)::HUGEINT // nullif(opening * 100, 0)::HUGEINT * 0.001)
            ::DECIMAL(18, 2) AS opening_pct,
        closing_amount,
        ((closing_amount * 10000000)::HUGEINT // nullif(closing * 100, 0)::HUGEINT * 0.001)
            ::DECIMAL(18, 2) AS closing_pct
    FROM details JOIN headers USING (header_no)
    UNION ALL SELECT header_no, opening, 100, closing, 100 FROM headers
    UNION ALL
    SELECT (SELECT 8 + count(*)::INT FROM type_lines), opening_amount, 100, closing_amount, 100
    FROM ($individual_deposits)
)
SELECT line_no, section, item, opening_amount::DECIMAL(18, 2) AS opening_amount, opening_pct,
    closing_amount::DECIMAL(18, 2) AS closing_amount, closing_pct
FROM ($report_layout) JOIN figures USING (line_no)
