SELECT * FROM ($deposit_report)
