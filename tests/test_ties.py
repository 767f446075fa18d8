"""Tests for the report under each tie-breaking rule for ledger rows with equal timestamps."""

import pytest

from depositlens.defaults import CLOSING_DATE
from depositlens.plans.report.ties import report_tie_break_range
from tests.support.books import add_row_numbers, write_dataset
from tests.support.comparing import collect_rows

TIES_DATASET = {
    "demand_ledger": [
        (9, "A", "VND", "2024-01-01", "1000", "2024-03-01"),
        (1, "A", "VND", "2024-02-01", "50", "2024-03-03"),
        (2, "A", "VND", "2024-02-01", "20", "2024-03-02"),
        (2, "A", "VND", "2024-02-01", None, "2024-03-01"),
    ],
    "savings_deposits": add_row_numbers(("C", "VND", "7", "2024-01-01", "2025-01-01")),
    "customers": [("C", "A", "CN", None, None)] * 2,
}


@pytest.mark.parametrize(("sequence", "picked"), [("txn_id", 20), ("loaded_ts", 50)])
def test_sequence_column_breaks_ties_within_min_max_range(
    spark, tmp_path, sequence, picked
):
    lines_df = report_tie_break_range(
        spark,
        write_dataset(tmp_path, TIES_DATASET),
        CLOSING_DATE,
        CLOSING_DATE,
        sequence,
    )
    assert collect_rows(lines_df.drop("report_date")) == [
        (1, picked, 0, 50),
        (2, picked, 0, 50),
        (3, 0, 0, 0),
        (4, 7, 7, 7),
        (5, 7, 7, 7),
        (6, 0, 0, 0),
        (7, 0, 0, 0),
        (8, 2 * (picked + 7), 14, 114),
    ]
