"""Test the listings and totals behind the report against hand-calculated expected rows."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from depositlens.catalog import discover_jobs
from tests.support.books import (
    WORKED_EXAMPLE,
    build_ledger_rows,
    add_row_numbers,
    write_dataset,
)
from tests.support.comparing import to_multiset

JOBS = discover_jobs()
PERIOD = (date(2023, 12, 31), date(2024, 6, 30))
ACTIVE_CONTRACT_DATES = ("2024-01-01", "2025-01-01")
JOINT_STOCK = "III.1 Công ty cổ phần"
LIMITED = "III.2 Công ty TNHH"
COOPERATIVE = "III.3 Hợp tác xã"
INDIVIDUALS = "TIỀN GỬI CỦA CÁC CÁ NHÂN"


def get_example_contracts(**ids_by_product):
    """Return the worked example's contracts with the given IDs for each product."""
    return [
        (product, *row[:3], Decimal(row[3]), *map(date.fromisoformat, row[4:]))
        for product, contract_ids in ids_by_product.items()
        for row in WORKED_EXAMPLE[f"{product}_deposits"]
        if row[0] in contract_ids
    ]


EXPECTED_WORKED_EXAMPLE_ROWS = {
    "table_completeness": [
        ("demand_ledger", 8, 8),
        ("savings_deposits", 4, 4),
        ("term_deposits", 5, 5),
        ("customers", 5, 0),
        ("enterprise_types", 3, 3),
    ],
    "listed_currency_totals": [
        ("VND", 1, 4, Decimal("8700000.30"), Decimal("8700000.30")),
        ("USD", 25_000, 3, 360, 9_000_000),
        ("EUR", 33_000, 2, 110, 3_630_000),
    ],
    "currencies_in_use": [
        *(
            (product, currency)
            for product in ("demand", "savings", "term")
            for currency in ("VND", "USD", "EUR")
        ),
        ("term", "JPY"),
    ],
    "records_per_line": [
        (1, JOINT_STOCK, 1, 1),
        (2, LIMITED, 1, 1),
        (3, COOPERATIVE, 0, 0),
        (4, INDIVIDUALS, 3, 3),
    ],
    "record_line_labels": [
        ("C1", "A1", JOINT_STOCK),
        ("C2", "A2", LIMITED),
        ("C3", "A3", INDIVIDUALS),
        ("C4", "A4", INDIVIDUALS),
        ("C5", None, INDIVIDUALS),
    ],
    "contract_register": get_example_contracts(
        savings=[1, 2, 3, 4], term=[1, 2, 3, 4, 5]
    ),
    "contracts_active_at": get_example_contracts(savings=[1, 4], term=[1, 4, 5]),
    "listed_foreign_contracts": get_example_contracts(savings=[3, 4], term=[2, 4]),
    "contract_terms": [
        ("savings", 1, 366, 3_000_000),
        ("savings", 2, 182, 1_000_000),
        ("savings", 3, 364, 990_000),
        ("savings", 4, 183, 1_000_000),
        ("term", 1, 549, 4_000_000),
        ("term", 2, 182, 5_000_000),
        ("term", 3, 184, 2_000_000),
        ("term", 4, 366, 3_300_000),
        ("term", 5, 731, 1_000_000),
    ],
    "contract_totals_by_customer": [
        ("C1", 1, 4_000_000),
        ("C2", 2, 4_300_000),
        ("C3", 1, 3_000_000),
        ("C5", 1, 1_000_000),
    ],
    "contract_totals_by_currency": [
        ("VND", 3_000_000, 4_000_000, 7_000_000),
        ("USD", 1_000_000, 0, 1_000_000),
        ("EUR", 0, 3_300_000, 3_300_000),
        ("JPY", 0, 1_000_000, 1_000_000),
    ],
    "contract_currency_shares": [
        ("savings", "VND", 3_000_000, 12_300_000, Decimal("24.39")),
        ("savings", "USD", 1_000_000, 12_300_000, Decimal("8.13")),
        ("term", "VND", 4_000_000, 12_300_000, Decimal("32.52")),
        ("term", "EUR", 3_300_000, 12_300_000, Decimal("26.83")),
        ("term", "JPY", 1_000_000, 12_300_000, Decimal("8.13")),
    ],
    "individual_customers": [
        ("C3", "A3", "CN", None, None),
        ("C4", "A4", "CN", None, None),
        ("C5", None, "CN", None, None),
    ],
    "customers_with_type": [
        ("C1", "A1", "CP", 1, "Công ty cổ phần"),
        ("C2", "A2", "TNHH", 2, "Công ty TNHH"),
        *(
            (*ids, None, None, None)
            for ids in [("C3", "A3"), ("C4", "A4"), ("C5", None)]
        ),
    ],
    "customers_with_savings": [
        ("C1", "A1", "DN", 0),
        ("C2", "A2", "DN", 0),
        ("C3", "A3", "CN", 3_000_000),
        ("C4", "A4", "CN", 0),
        ("C5", None, "CN", 1_000_000),
    ],
    "individual_totals": [
        ("C3", "A3", 3_000_000, Decimal("700000.30"), Decimal("3700000.30")),
        ("C4", "A4", 0, 330_000, 330_000),
        ("C5", None, 1_000_000, None, 1_000_000),
    ],
    "account_currency_split": [
        ("A1", 1_500_000, 0),
        ("A2", 0, 7_500_000),
        ("A3", Decimal("200000.30"), 500_000),
        ("A4", 0, 330_000),
    ],
    "period_activity": [
        ("A1", 1, *[datetime(2024, 3, 1, 9)] * 2, *PERIOD),
        ("A2", 1, *[datetime(2024, 6, 30, 10)] * 2, *PERIOD),
        ("A3", 1, *[datetime(2024, 5, 1, 9)] * 2, *PERIOD),
        ("A4", 1, *[datetime(2024, 2, 1, 9)] * 2, *PERIOD),
    ],
}

EXPECTED_CLOSING_LINES = {
    "report_by_product": [
        (1, "TIỀN GỬI KHÔNG KỲ HẠN", "10030000.30", "100.00"),
        (2, "I.1 Tiền gửi không kỳ hạn bằng VND", "1700000.30", "16.95"),
        (3, "I.2 Tiền gửi không kỳ hạn bằng ngoại tệ", "8330000.00", "83.05"),
        (4, "TIỀN GỬI CÓ KỲ HẠN", "12300000.00", "100.00"),
        (5, "II.1 Tiền gửi có kỳ hạn bằng VND", "7000000.00", "56.91"),
        (6, "II.2 Tiền gửi có kỳ hạn bằng ngoại tệ", "5300000.00", "43.09"),
    ],
    "report_by_customer_class": [
        (1, "TIỀN GỬI CỦA CÁC TỔ CHỨC KINH TẾ", "17300000.00", "100.00"),
        (2, JOINT_STOCK, "5500000.00", "31.79"),
        (3, LIMITED, "11800000.00", "68.21"),
        (4, COOPERATIVE, "0.00", "0.00"),
        (5, INDIVIDUALS, "5030000.30", "100.00"),
    ],
}


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs the named job on the given tables."""
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_dataset(tmp_path, tables)
    )


@pytest.mark.parametrize("name", EXPECTED_WORKED_EXAMPLE_ROWS)
def test_job_output_matches_worked_example(spark, worked_book, name):
    assert to_multiset(JOBS[name](spark, worked_book)) == to_multiset(
        EXPECTED_WORKED_EXAMPLE_ROWS[name]
    )


@pytest.mark.parametrize("name", EXPECTED_CLOSING_LINES)
def test_report_breakdowns_list_headers_before_details(spark, worked_book, name):
    lines = JOBS[name](spark, worked_book).collect()
    actual = [
        (row.line_no, row.item, str(row.closing_amount), str(row.closing_pct))
        for row in lines
    ]
    assert actual == EXPECTED_CLOSING_LINES[name]


def test_contract_status(result):
    status_by_dates = {
        (None, "2025-01-01"): "undated",
        ("2024-07-05", "2024-07-05"): "never_active",
        ("2024-06-30", "2024-07-01"): "active",
        ("2024-07-01", "2024-08-01"): "not_started",
        ("2024-01-01", "2024-06-30"): "matured",
    }
    term_rows = add_row_numbers(
        *(("C1", "VND", 1, *dates) for dates in status_by_dates)
    )
    actual_df = result("contract_status", term_deposits=term_rows).drop("product")
    assert to_multiset(actual_df) == to_multiset(
        [*enumerate(status_by_dates.values(), 1)]
    )


def test_customers_named_after_type(result):
    cases = [("A", "The Co-op shop", True), ("A", "Coop", False), ("A", "CO-OP", False)]
    cases += [("A", None, None), ("B", "Co-op", None)]
    customers = [(i, None, "DN", code, name) for i, (code, name, _) in enumerate(cases)]
    actual_df = result(
        "customers_named_after_type",
        customers=[*customers, ("unlisted", None, "DN", "C", "Co-op")],
        enterprise_types=[(1, "A", "Co_op"), (2, "B", None)],
    )
    assert to_multiset(actual_df) == to_multiset(
        [(str(i), None, code, is_match) for i, (code, _, is_match) in enumerate(cases)]
    )


def test_ledger_in_vnd(result):
    cases = [
        ("VND", -7, -7, False),
        ("USD", Decimal("0.01"), 250, False),
        ("EUR", None, None, False),
        ("usd", 2, 40_000, True),
        (None, 3, 60_000, True),
    ]
    ledger = build_ledger_rows(
        *(("A", currency, None, balance) for currency, balance, *_ in cases)
    )
    actual_df = result("ledger_in_vnd", demand_ledger=ledger)
    assert to_multiset(actual_df.drop("txn_id", "account_id")) == to_multiset(cases)


def test_foreign_currency_shares_are_rounded_once(result):
    amounts = [
        ("C1", "USD", 1),
        ("C1", "VND", "177511.14"),
        ("C2", "VND", 0),
        (None, "USD", 1),
    ]
    amounts += [("C3", "USD", 1), ("C3", "VND", 775_000)]
    savings = add_row_numbers(*((*row, *ACTIVE_CONTRACT_DATES) for row in amounts))
    assert to_multiset(
        result("foreign_currency_shares", savings_deposits=savings)
    ) == to_multiset(
        [
            ("C1", Decimal("177511.14"), 25_000, Decimal("12.34")),
            ("C2", 0, 0, None),
            ("C3", 775_000, 25_000, Decimal("3.13")),
        ]
    )


def test_whole_vnd_amounts_are_rounded_half_away_from_zero(result):
    cases = [
        ("A", "2.50", 3, "0.50"),
        ("B", "-0.50", -1, "-0.50"),
        ("C", "2.49", 2, "-0.49"),
    ]
    ledger = build_ledger_rows(
        *((account, "VND", "2024-01-01", balance) for account, balance, *_ in cases)
    )
    expected = [(account, *map(Decimal, amounts)) for account, *amounts in cases]
    assert to_multiset(
        result("accounts_in_whole_vnd", demand_ledger=ledger)
    ) == to_multiset(expected)
