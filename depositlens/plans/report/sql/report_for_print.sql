SELECT line_no, section AS "TIÊU CHÍ CHUNG", item AS "TIÊU CHÍ",
    opening_amount AS "SỐ TIỀN 1", opening_pct AS "TỶ LỆ 1",
    closing_amount AS "SỐ TIỀN 2", closing_pct AS "TỶ LỆ 2"
FROM ($deposit_report)
