-- The printed labels of the report's lines.
SELECT * FROM (VALUES
    (1, 'THEO LOẠI TIỀN GỬI', 'TIỀN GỬI KHÔNG KỲ HẠN'),
    (2, 'TIỀN GỬI KHÔNG KỲ HẠN', 'I.1 Tiền gửi không kỳ hạn bằng VND'),
    (3, 'TIỀN GỬI KHÔNG KỲ HẠN', 'I.2 Tiền gửi không kỳ hạn bằng ngoại tệ'),
    (4, ' ', 'TIỀN GỬI CÓ KỲ HẠN'),
    (5, 'TIỀN GỬI CÓ KỲ HẠN', 'II.1 Tiền gửi có kỳ hạn bằng VND'),
    (6, 'TIỀN GỬI CÓ KỲ HẠN', 'II.2 Tiền gửi có kỳ hạn bằng ngoại tệ'),
    (7, '', 'TIỀN GỬI CỦA CÁC TỔ CHỨC KINH TẾ')
) fixed(line_no, section, item)
UNION ALL SELECT 7 + place, 'TIỀN GỬI THEO ĐỐI TƯỢNG LOẠI HÌNH DOANH NGHIỆP', item FROM type_lines
UNION ALL SELECT 8 + count(*)::INT, 'TIỀN GỬI THEO ĐỐI TƯỢNG CÁ NHÂN', 'TIỀN GỬI CỦA CÁC CÁ NHÂN'
FROM type_lines
