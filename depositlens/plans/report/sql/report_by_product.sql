SELECT * FROM ($deposit_report) WHERE line_no <= 6
