"""Test the report against hand-calculated figures and check its invariants."""

from decimal import Decimal

import pytest

from depositlens import (
    BankTables,
    Rates,
    build_report,
    core_banking_tables,
    open_tables,
)
from depositlens.operators.snapshots import deduplicate_by_sequence
from depositlens.plans.book import BALANCE_KEY
from depositlens.plans.report import jobs
from depositlens.plans.report.analysis import (
    cross_section_ratio,
    section_reconciliation,
)
from depositlens.plans.report.bridge import report_defect_attribution
from depositlens.sources.core_banking import SOURCE_NAMES
from tests.support.books import (
    WORKED_EXAMPLE,
    build_ledger_rows,
    add_row_numbers,
    write_dataset,
)
from tests.support.comparing import collect_rows

OPENING, CLOSING = "2023-12-31", "2024-06-30"
METRIC_COLUMNS = ["opening_amount", "opening_pct", "closing_amount", "closing_pct"]

EXPECTED_CORRECTED_REPORT = """
TIỀN GỬI KHÔNG KỲ HẠN                    |  3700000.30 | 100    | 10030000.30 | 100
I.1 Tiền gửi không kỳ hạn bằng VND       |  1200000.30 |  32.43 |  1700000.30 |  16.95
I.2 Tiền gửi không kỳ hạn bằng ngoại tệ  |  2500000    |  67.57 |  8330000    |  83.05
TIỀN GỬI CÓ KỲ HẠN                       | 16000000    | 100    | 12300000    | 100
II.1 Tiền gửi có kỳ hạn bằng VND         | 10000000    |  62.50 |  7000000    |  56.91
II.2 Tiền gửi có kỳ hạn bằng ngoại tệ    |  6000000    |  37.50 |  5300000    |  43.09
TIỀN GỬI CỦA CÁC TỔ CHỨC KINH TẾ         | 15500000    | 100    | 17300000    | 100
III.1 Công ty cổ phần                    | 10000000    |  64.52 |  5500000    |  31.79
III.2 Công ty TNHH                       |  5500000    |  35.48 | 11800000    |  68.21
III.3 Hợp tác xã                         |        0    |   0    |        0    |   0
TIỀN GỬI CỦA CÁC CÁ NHÂN                 |  4200000.30 | 100    |  5030000.30 | 100
"""

EXPECTED_AS_WRITTEN_REPORT = """
TIỀN GỬI KHÔNG KỲ HẠN                    |  7400001    | 100    |  7400001    | 100
I..1Tiền gửi không kỳ hạn bằng VND       |  2400000.60 |   0    |  3400000.60 |   0
I..2 Tiền gửi không kỳ hạn bằng ngoại tệ |  5000000    |   0    |  3330000    |   0
TIỀN GỬI CÓ KỲ HẠN                       | 15000000    | 100    | 15000000    | 100
II..1 Tiền gửi có kỳ hạn bằng VND        | 10000000    |   0    |  7000000    |   0
II..2 Tiền gửi có kỳ hạn bằng ngoại tệ   |  5000000    |   0    |  1000000    |   0
II..2 Tiền gửi có kỳ hạn bằng ngoại tệ   |        0    |   0    |  3300000    |   0
TIỀN GỬI CỦA CÁC TỔ CHỨC KINH TẾ         | 13000250    | 100    | 13000250    | 100
III.1 Công ty cổ phần                    | 11000000    |  73.33 |  5500000    |  84.61
III.2 Công ty TNHH                       |  2000250    |  13.34 |  3300250    |  15.39
III.3 Hợp tác xã                         |        0    |   0    |        0    |   0
III.1 Công ty cổ phần                    |        0    |   0    |  5500000    |   0
III.2 Công ty TNHH                       |        0    |   0    |  3300250    |   0
III.3 Hợp tác xã                         |        0    |   0    |        0    |   0
TIỀN GỬI CỦA CÁC CÁ NHÂN                 |  4400001    | 100    |  4000030    | 100
"""


def parse_expected_report(table_text):
    rows = (
        [cell.strip() for cell in line.split("|")]
        for line in table_text.strip().splitlines()
    )
    return [
        (line_no, item, *map(Decimal, metrics))
        for line_no, (item, *metrics) in enumerate(rows, 1)
    ]


def collect_closing_amounts(report_df):
    return [amount for (amount,) in collect_rows(report_df.select("closing_amount"))]


def test_report_matches_worked_example_in_line_order(spark, worked_book):
    report_df = jobs.deposit_report(spark, worked_book, OPENING, CLOSING)
    assert collect_rows(report_df.drop("section")) == parse_expected_report(
        EXPECTED_CORRECTED_REPORT
    )


def test_as_written_report_matches_worked_example(spark, worked_book):
    report_df = jobs.deposit_report_as_written(spark, worked_book, OPENING, CLOSING)
    assert collect_rows(report_df.drop("section")) == parse_expected_report(
        EXPECTED_AS_WRITTEN_REPORT
    )


def test_reversed_dates_swap_opening_and_closing_columns(spark, worked_book):
    report_df = jobs.deposit_report(spark, worked_book, CLOSING, OPENING)
    swapped_df = report_df.select(
        "line_no", "item", *METRIC_COLUMNS[2:], *METRIC_COLUMNS[:2]
    )
    assert collect_rows(swapped_df) == parse_expected_report(EXPECTED_CORRECTED_REPORT)


def test_equal_dates_give_equal_opening_and_closing_columns(spark, worked_book):
    report_df = jobs.deposit_report(spark, worked_book, CLOSING, CLOSING)
    assert collect_rows(report_df.select(METRIC_COLUMNS)) == [
        line[4:] * 2 for line in parse_expected_report(EXPECTED_CORRECTED_REPORT)
    ]


def test_report_is_unaffected_by_partitioning_duplicates_and_future_transactions(
    spark, tmp_path
):
    future_rows = build_ledger_rows(
        ("A1", "VND", "2024-07-01 00:00", "1"), ("A9", "VND", "2025-01-01", "1")
    )
    ledger = [*future_rows, *reversed(WORKED_EXAMPLE["demand_ledger"] * 2)]
    file_tables = open_tables(
        spark, write_dataset(tmp_path, {**WORKED_EXAMPLE, "demand_ledger": ledger})
    )
    repartitioned_dfs = {
        name: file_tables.table(name).repartition(5) for name in WORKED_EXAMPLE
    }
    report_df = build_report(
        BankTables.from_frames(spark, **repartitioned_dfs), OPENING, CLOSING
    )
    assert collect_rows(report_df.drop("section")) == parse_expected_report(
        EXPECTED_CORRECTED_REPORT
    )


def test_report_runs_on_core_banking_schema(spark, worked_book):
    file_tables = open_tables(spark, worked_book)
    source_dfs = {}
    for name, (source_table, column_mapping) in SOURCE_NAMES.items():
        cast_exprs = (
            f"string({column}) AS {source_column}"
            for column, source_column in column_mapping.items()
        )
        source_dfs[source_table] = file_tables.table(name).selectExpr(*cast_exprs)
    tables = core_banking_tables(spark, source_dfs.get)
    report_df = build_report(tables, OPENING, CLOSING, "as_written")
    assert collect_rows(report_df.drop("section")) == parse_expected_report(
        EXPECTED_AS_WRITTEN_REPORT
    )
    attributions = [
        collect_rows(report_defect_attribution(spark, source))
        for source in (tables, worked_book)
    ]
    assert attributions[0] == attributions[1]


def test_ties_can_be_broken_by_sequence_number_instead_of_balance(spark, tmp_path):
    ledger = build_ledger_rows(
        *(("A", "VND", "2024-01-01", balance) for balance in (5, 9, 7))
    )
    tables = open_tables(spark, write_dataset(tmp_path, {"demand_ledger": ledger}))
    deduplicated_tables = tables.with_ledger(
        deduplicate_by_sequence(tables.ledger, BALANCE_KEY, "txn_id")
    )
    assert collect_closing_amounts(jobs.demand_by_currency(spark, tables)) == [9, 0]
    assert collect_closing_amounts(
        jobs.demand_by_currency(spark, deduplicated_tables)
    ) == [7, 0]


def test_custom_rates_revalue_foreign_currency_amounts(spark, worked_book):
    rates = Rates({"USD": Decimal("25400.5"), "JPY": 170}, fallback=0)
    lines_df = jobs.term_by_currency(spark, worked_book, rates=rates)
    assert collect_closing_amounts(lines_df) == [
        7_000_000,
        40 * Decimal("25400.5") + 50 * 170,
    ]


def test_converted_amounts_are_rounded_per_line_not_per_account(spark, tmp_path):
    ledger = build_ledger_rows(
        *((f"A{n}", "JPY", "2024-01-01", "0.01") for n in range(10))
    )
    data_dir = write_dataset(tmp_path, {"demand_ledger": ledger})
    report_df = jobs.deposit_report(
        spark, data_dir, rates=Rates({"JPY": Decimal("170.5")}, 0)
    )
    assert collect_closing_amounts(report_df)[:3] == [
        Decimal("17.05"),
        0,
        Decimal("17.05"),
    ]


def test_latest_balance_handles_ties_nulls_and_invalid_currencies(spark, tmp_path):
    ledger = build_ledger_rows(
        ("tied", "VND", "2024-06-30 23:59:59.999999", "1"),
        ("tied", "VND", "2024-06-30 23:59:59.999999", "2"),
        ("tied", "VND", "2024-06-30 23:59:59.999999", None),
        ("emptied", "VND", "2024-01-01", "10"),
        ("emptied", "VND", "2024-01-02", None),
        ("untimed", "VND", None, "100"),
        (None, "VND", "2024-01-01", "5000"),
        (None, "VND", "2024-01-02", "1000"),
        ("miscoded", "vnd", "2024-01-01", "1"),
        ("miscoded", None, "2024-01-01", "-3"),
    )
    lines_df = jobs.demand_by_currency(
        spark, write_dataset(tmp_path, {"demand_ledger": ledger})
    )
    assert collect_closing_amounts(lines_df) == [1002, -40_000]


@pytest.mark.parametrize(
    ("second_code", "expected"), [(None, [7, 7]), ("MTV", [7, 30])]
)
def test_legacy_line_without_customers_inherits_total(
    spark, tmp_path, second_code, expected
):
    dataset = {
        "enterprise_types": [
            (1, "TNHH", "Công ty TNHH"),
            (2, "MTV", "Công ty TNHH MTV"),
        ],
        "customers": [
            ("C1", None, "DN", "TNHH", None),
            ("C2", None, "DN", second_code, None),
        ],
        "term_deposits": add_row_numbers(
            ("C1", "VND", "7", "2023-01-01", "2025-01-01"),
            ("C2", "VND", "30", "2023-01-01", "2025-01-01"),
        ),
    }
    lines_df = jobs.deposits_by_enterprise_type_as_written(
        spark, write_dataset(tmp_path, dataset)
    )
    assert collect_closing_amounts(lines_df.orderBy("copy_no", "item")) == expected * 2


def test_empty_dataset_returns_all_fixed_lines(spark, empty_book):
    header = (0, 100, 0, 100)
    detail = (0, None, 0, None)
    corrected_df = jobs.deposit_report(spark, empty_book).select(METRIC_COLUMNS)
    assert collect_rows(corrected_df) == [
        header,
        detail,
        detail,
        header,
        detail,
        detail,
        header,
        header,
    ]
    assert collect_closing_amounts(
        jobs.deposit_report_as_written(spark, empty_book)
    ) == [0] * 7 + [None, 0]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_total_over_18_digits_raises_overflow_error(spark, tmp_path, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    ledger = build_ledger_rows(
        ("A", "VND", "2024-01-01", "9999999999999999.99"),
        ("A", "USD", "2024-01-01", "0.01"),
    )
    with pytest.raises(Exception, match="overflows 18 digits"):
        jobs.deposit_report(
            spark, write_dataset(tmp_path, {"demand_ledger": ledger})
        ).collect()


@pytest.mark.parametrize(
    "day", ["2023-02-29", "30/06/2024", "20240630", "2024-06-30 ", "", None]
)
def test_rejects_invalid_dates(spark, worked_book, day):
    with pytest.raises(ValueError):
        jobs.deposit_report(spark, worked_book, opening=day)


def test_rejects_unknown_mode(spark, worked_book):
    with pytest.raises(ValueError, match="as_written"):
        build_report(open_tables(spark, worked_book), OPENING, CLOSING, "legacy")


def test_reconciliation_gaps_sum_to_difference_between_breakdowns(spark, odd_book):
    ratios_df = cross_section_ratio(spark, odd_book)
    section_totals = dict(collect_rows(ratios_df.select("section_no", "amount_vnd")))
    total_gap = sum(
        gap
        for (gap,) in collect_rows(
            section_reconciliation(spark, odd_book).select("gap_vnd")
        )
    )
    assert (
        total_gap
        == section_totals[3] + section_totals[4] - section_totals[1] - section_totals[2]
        != 0
    )
