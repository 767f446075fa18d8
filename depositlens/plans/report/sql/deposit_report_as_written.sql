WITH demand AS ($demand_by_currency_as_written),
placed AS ($term_by_currency_as_written),
types AS ($deposits_by_enterprise_type_as_written),
totals AS (
    SELECT (SELECT round(sum(opening_amount))::DECIMAL(38, 2) FROM demand) AS one,
        (SELECT round(sum(opening_amount))::DECIMAL(38, 2) FROM placed) AS two,
        (SELECT round(sum(opening_amount))::DECIMAL(38, 2) FROM types) AS three,
        (SELECT count(*)::INT FROM type_lines) AS n
)
SELECT 8 + (copy_no - 1) * n + place AS line_no,
    'TIỀN GỬI THEO ĐỐI TƯỢNG LOẠI HÌNH DOANH NGHIỆP' AS section,
    item,
    opening_amount,
    ((opening_amount * 10000000)::HUGEINT // nullif(two * 100, 0)::HUGEINT * 0.001)
        ::DECIMAL(18, 2) AS opening_pct,
    closing_amount,
    ((opening_amount * 10000000)::HUGEINT // nullif(three * 100, 0)::HUGEINT * 0.001)
        ::DECIMAL(18, 2) AS closing_pct
FROM type_lines JOIN (SELECT DISTINCT * FROM types) USING (item), totals
UNION ALL SELECT 1, 'THEO LOẠI TIỀN GỬI', 'TIỀN GỬI KHÔNG KỲ HẠN', one, 100, one, 100 FROM totals
UNION ALL SELECT 1 + line_no, 'TIỀN GỬI KHÔNG KỲ HẠN', item, opening_amount, 0, closing_amount, 0
FROM demand
UNION ALL SELECT 4, ' ', 'TIỀN GỬI CÓ KỲ HẠN', two, 100, two, 100 FROM totals
UNION ALL SELECT 4 + line_no, 'TIỀN GỬI CÓ KỲ HẠN', item, opening_amount, 0, closing_amount, 0
FROM placed
UNION ALL SELECT 8, '', 'TIỀN GỬI CỦA CÁC TỔ CHỨC KINH TẾ', three, 100, three, 100 FROM totals
UNION ALL
SELECT 9 + 2 * n, 'TIỀN GỬI THEO ĐỐI TƯỢNG CÁ NHÂN', item, opening_amount, 100, closing_amount, 100
FROM ($individual_deposits_as_written), totals
