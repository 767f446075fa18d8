WITH totals AS (
    SELECT row_number() OVER (ORDER BY line_no)::INT AS section_no,
        closing_amount::DECIMAL(38, 2) AS vnd
    FROM ($deposit_report)
    WHERE line_no IN (1, 4, 7, (SELECT 8 + count(*) FROM type_lines))
)
SELECT own.section_no, own.vnd AS amount_vnd, base.section_no AS base_section_no,
    ((own.vnd * 10000000)::HUGEINT // nullif(base.vnd * 100, 0)::HUGEINT * 0.001)
        ::DECIMAL(18, 2) AS ratio_pct
FROM totals own JOIN totals base ON own.section_no + base.section_no = 5
