SELECT * REPLACE (line_no - 6 AS line_no) FROM ($deposit_report) report WHERE report.line_no > 6
