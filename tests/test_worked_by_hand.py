"""Tests against results calculated by hand from each job's rules, without reference SQL or code."""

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
from tests.support.comparing import to_multiset, collect_rows

JOBS = discover_jobs()
ACTIVE_CONTRACT_DATES = ("2024-01-01", "2025-01-01")
TYPES = [(1, "CP", "one"), (2, "CP", "again"), (3, "HTX", "other")]


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs the named job on the given tables and collects its rows."""
    return lambda job_name, **tables: collect_rows(
        JOBS[job_name](spark, write_dataset(tmp_path, tables))
    )


def test_term_deposit_shares(result):
    customers = [
        *[("C1", "CP")] * 2,
        ("C1", "HTX"),
        ("C2", "CP"),
        ("C3", "cp"),
        ("C4", "CP"),
    ]
    rows = result(
        "term_deposit_shares",
        customers=[
            (customer_id, None, "DN", type_code, None)
            for customer_id, type_code in customers
        ],
        enterprise_types=TYPES,
        term_deposits=add_row_numbers(
            ("C1", "USD", 1, *ACTIVE_CONTRACT_DATES),
            ("C1", "VND", None, *ACTIVE_CONTRACT_DATES),
            ("C2", "VND", 75_000, *ACTIVE_CONTRACT_DATES),
            ("C3", "VND", 80_000, *ACTIVE_CONTRACT_DATES),
            (None, None, 1, *ACTIVE_CONTRACT_DATES),
            ("C4", "VND", 9, "2024-01-01", "2024-06-30"),
        ),
    )
    assert sorted(rows) == [
        ("CP", "C1", 25_000, 100_000, 25.0, 12.5),
        ("CP", "C2", 75_000, 100_000, 75.0, 37.5),
        ("HTX", "C1", 25_000, 25_000, 100.0, 12.5),
    ]


def test_section_subtotals(result):
    expected = [
        (0, "demand", "VND", Decimal("1200000.30"), Decimal("1700000.30")),
        (0, "demand", "USD", 2_500_000, 8_000_000),
        (0, "demand", "EUR", 0, 330_000),
        (1, "demand", None, Decimal("3700000.30"), Decimal("10030000.30")),
        (0, "savings", "VND", 4_000_000, 3_000_000),
        (0, "savings", "USD", 0, 1_000_000),
        (1, "savings", None, 4_000_000, 4_000_000),
        (0, "term", "VND", 6_000_000, 4_000_000),
        (0, "term", "USD", 5_000_000, 0),
        (0, "term", "EUR", 0, 3_300_000),
        (0, "term", "JPY", 1_000_000, 1_000_000),
        (1, "term", None, 12_000_000, 8_300_000),
        (2, None, None, Decimal("19700000.30"), Decimal("22330000.30")),
    ]
    assert to_multiset(result("section_subtotals", **WORKED_EXAMPLE)) == to_multiset(
        expected
    )


def test_same_currency_holdings(result):
    holders = [("C", "A"), ("C", "A"), ("C", "B"), (None, "A"), ("C", "unused")]
    rows = result(
        "same_currency_holdings",
        customers=[(*holder, None, None, None) for holder in holders],
        demand_ledger=build_ledger_rows(
            ("A", "USD", "2024-06-30 23:00", 5),
            ("A", "USD", "2024-07-01", 6),
            ("A", None, "2024-01-01", 7),
            ("B", "USD", "2024-01-01", None),
        ),
        savings_deposits=add_row_numbers(
            *[("C", "USD", 10, *ACTIVE_CONTRACT_DATES)] * 2,
            ("C", None, 99, *ACTIVE_CONTRACT_DATES),
        ),
        term_deposits=add_row_numbers(
            ("C", "USD", 3, *ACTIVE_CONTRACT_DATES),
            ("C", "usd", 99, *ACTIVE_CONTRACT_DATES),
        ),
    )
    assert to_multiset(rows) == to_multiset(
        [
            ("C", "A", "USD", 5, 20, 3),
            ("C", "A", None, 7, 0, 0),
            ("C", "B", "USD", None, 20, 3),
        ]
    )


def test_customer_validation(result):
    records = [
        ("sound", "A", "CN", None),
        (None, "A", None, "?"),
        *[("copied", "B", "DN", "CP")] * 2,
        ("torn", "C", "CN", "CP"),
        ("torn", None, "CN", ""),
        ("lost", "C", "cn", None),
    ]
    customers = [(*record, None) for record in records]
    expected = [
        (None, "no_id", 1),
        ("copied", "repeated_id", 2),
        ("torn", "repeated_id", 2),
        ("torn", "conflicting_class", 2),
        ("torn", "shared_account", 1),
        ("torn", "both_sections", 1),
        ("torn", "unknown_type", 1),
        ("lost", "shared_account", 1),
        ("lost", "no_section", 1),
    ]
    rows = result("customer_validation", customers=customers, enterprise_types=TYPES)
    assert to_multiset(rows) == to_multiset(expected)


def test_maturity_ladder(result):
    contracts = [
        ("VND", 999, "2024-06-30"),
        ("VND", 100, "2024-07-07"),
        ("EUR", 1, "2024-07-08"),
        (None, None, "2024-07-30"),
        ("VND", -40, "2025-06-30"),
        (None, 2, "2025-07-01"),
    ]
    savings = add_row_numbers(
        *(
            (None, currency, amount, "2024-01-01", maturity)
            for currency, amount, maturity in contracts
        )
    )
    assert sorted(result("maturity_ladder", savings_deposits=savings)) == [
        ("savings", 1, 1, 100, 0, 100),
        ("savings", 2, 2, 0, 33_000, 33_100),
        ("savings", 3, 0, 0, 0, 33_100),
        ("savings", 4, 0, 0, 0, 33_100),
        ("savings", 5, 1, -40, 0, 33_060),
        ("savings", 6, 1, 0, 40_000, 73_060),
        *(("term", bucket, 0, 0, 0, 0) for bucket in range(1, 7)),
    ]


def test_dated_rate_revaluation(result):
    rows = result(
        "dated_rate_revaluation",
        demand_ledger=build_ledger_rows(
            ("A", "USD", "2023-06-01", 10), ("A", "VND", "2024-02-01", 8)
        ),
        term_deposits=add_row_numbers(
            ("C", "USD", 5, *ACTIVE_CONTRACT_DATES),
            ("C", "SGD", 2, *ACTIVE_CONTRACT_DATES),
        ),
        fx_rates=add_row_numbers(
            ("USD", "2021-01-04", 23_000),
            ("USD", "2024-06-28", 26_000),
            ("USD", "2024-06-28", 24_000),
            ("USD", "2024-06-30", 0),
            ("USD", "2024-07-01", 99_000),
            ("SGD", "2024-02-01", 18_000),
            ("VND", "2024-02-01", 7),
        ),
    )
    assert sorted(rows) == [
        ("SGD", 0, 2, 20_000, 18_000, 40_000, -4000),
        ("USD", 10, 15, 23_000, 24_000, 115_000, 15_000),
        ("VND", 0, 8, 1, 1, 8, 0),
    ]


def test_late_posting_restatement(result):
    ledger_rows = add_row_numbers(
        ("A", "VND", "2023-01-10", 100, "2023-02-01 00:00:00"),
        ("A", "VND", "2023-01-20", 300, "2023-02-01 00:00:01"),
        ("B", "USD", "2023-02-28", 2, "2023-04-15"),
    )
    rows = sorted(result("late_posting_restatement", demand_ledger=ledger_rows))
    assert rows[:3] == [
        (date(2023, 1, 31), 100, 300, 200, 1),
        (date(2023, 2, 28), 300, 50_300, 50_000, 1),
        (date(2023, 3, 31), 300, 50_300, 50_000, 1),
    ]
    assert [row[1:] for row in rows[3:]] == [(50_300, 50_300, 0, 0)] * 21


def test_funded_spells(result):
    rows = result(
        "funded_spells",
        savings_deposits=add_row_numbers(
            ("C", "VND", 100, "2024-01-01", "2024-03-01"),
            ("C", "VND", 120, "2024-03-01", "2024-04-01"),
            ("C", "VND", -5, "2024-04-02", "2024-05-01"),
            ("C", "VND", 999, "2024-04-01", "2024-04-01"),
        ),
        term_deposits=add_row_numbers(
            ("C", "VND", 30, "2024-02-01", "2024-02-02"),
            (None, "VND", 1, *ACTIVE_CONTRACT_DATES),
        ),
    )
    assert sorted(rows) == [
        ("C", date(2024, 1, 1), date(2024, 4, 1), 3, 130),
        ("C", date(2024, 4, 2), date(2024, 5, 1), 1, -5),
    ]


def test_saver_cohort_retention(result):
    contracts = [
        ("stays", "2024-10-05", "2025-06-01"),
        ("returns", "2024-10-31", "2024-11-30"),
        ("returns", "2024-12-31", "2025-01-31"),
        ("brief", "2024-10-01", "2024-10-02"),
        ("brief", "2020-01-01", "2019-01-01"),
        ("last", "2024-12-01", "2024-12-31"),
        ("too late", "2025-01-01", "2025-02-01"),
    ]
    savings = add_row_numbers(
        *((customer_id, None, None, *dates) for customer_id, *dates in contracts)
    )
    assert sorted(result("saver_cohort_retention", savings_deposits=savings)) == [
        (date(2024, 10, 1), date(2024, 10, 31), 3, 2, Decimal("66.67")),
        (date(2024, 10, 1), date(2024, 11, 30), 3, 1, Decimal("33.33")),
        (date(2024, 10, 1), date(2024, 12, 31), 3, 2, Decimal("66.67")),
        (date(2024, 12, 1), date(2024, 12, 31), 1, 0, 0),
    ]


def test_monetary_unit_sample(result):
    million = 10**6
    savings = [
        (None, "VND", amount * million, *ACTIVE_CONTRACT_DATES)
        for amount in (600, -9, 400, 1)
    ]
    rows = result(
        "monetary_unit_sample",
        savings_deposits=add_row_numbers(*savings),
        term_deposits=add_row_numbers(
            (None, "USD", 100_000, *ACTIVE_CONTRACT_DATES),
            (None, "VND", 7, *ACTIVE_CONTRACT_DATES),
        ),
    )
    assert sorted(rows) == [
        ("savings", 3, 400 * million, 1000 * million, 1),
        ("term", 1, 2500 * million, 3501 * million, 2),
    ]


def test_balance_at_contract_start(result):
    high_volume_rows = [
        ("busy", "VND", f"2024-01-{day:02}", day) for day in range(5, 25)
    ]
    low_volume_rows = [
        ("quiet", "VND", "2024-01-09 23:59", 100),
        ("quiet", "VND", "2024-01-20", None),
    ]
    start_dates = ["2024-01-05", "2024-01-09", "2024-01-10", "2024-03-01", None]
    rows = result(
        "balance_at_contract_start",
        customers=[
            ("C", account_id, None, None, None)
            for account_id in ("busy", "busy", "quiet")
        ],
        demand_ledger=build_ledger_rows(
            *high_volume_rows, *low_volume_rows, ("quiet", "USD", "2023-01-01", 5)
        ),
        term_deposits=add_row_numbers(
            *(("C", "VND", 109, start_date, None) for start_date in start_dates)
        ),
    )
    assert sorted(rows) == [
        (1, 0, None, None),
        (2, 1, 8, False),
        (3, 2, 109, True),
        (4, 2, 24, False),
        (5, 0, None, None),
    ]


def test_type_currency_grid(result):
    amount_by_cell = {("CP", "VND"): 4_000_000, ("TNHH", "EUR"): 3_300_000}
    cells = [
        (type_code, currency)
        for type_code in ("CP", "TNHH", "HTX")
        for currency in ("VND", "USD", "EUR")
    ]
    expected = [
        (
            (*cell, 1, 1, amount_by_cell[cell])
            if cell in amount_by_cell
            else (*cell, 0, 0, 0)
        )
        for cell in cells
    ]
    assert to_multiset(result("type_currency_grid", **WORKED_EXAMPLE)) == to_multiset(
        expected
    )


def test_balance_changes(result):
    assert sorted(result("balance_changes", **WORKED_EXAMPLE)) == [
        ("A1", "VND", 1_000_000, 1_500_000, 500_000, "up"),
        ("A2", "USD", 100, 300, 5_000_000, "up"),
        ("A3", "USD", 0, 20, 500_000, "new"),
        ("A3", "VND", Decimal("200000.30"), Decimal("200000.30"), 0, "same"),
        ("A4", "EUR", 0, 10, 330_000, "new"),
    ]


def test_customers_with_contracts(result):
    assert to_multiset(
        result("customers_with_contracts", **WORKED_EXAMPLE)
    ) == to_multiset(
        [
            ("C1", "A1", "CP", 1, "VND", 4_000_000, date(2024, 12, 1)),
            ("C2", "A2", "TNHH", 4, "EUR", 100, date(2025, 1, 15)),
            ("C2", "A2", "TNHH", 5, "JPY", 50, date(2025, 1, 1)),
            *(
                (*ids, *[None] * 5)
                for ids in [("C3", "A3"), ("C4", "A4"), ("C5", None)]
            ),
        ]
    )


def test_customers_with_balance(result):
    assert sorted(result("customers_with_balance", **WORKED_EXAMPLE)) == [
        ("C1", "A1", 1, 1_500_000, datetime(2024, 3, 1, 9)),
        ("C2", "A2", 1, 7_500_000, datetime(2024, 6, 30, 10)),
        ("C3", "A3", 2, Decimal("700000.30"), datetime(2024, 5, 1, 9)),
        ("C4", "A4", 1, 330_000, datetime(2024, 2, 1, 9)),
        ("C5", None, 0, 0, None),
    ]


def test_type_suggestions(result):
    names = {"C1": "one other", "C2": "again another", "C3": "One", "C4": None}
    customers = [
        (customer_id, None, "DN", "CP", name) for customer_id, name in names.items()
    ]
    assert sorted(
        result("type_suggestions", customers=customers, enterprise_types=TYPES)
    ) == [
        ("C1", None, "CP", 2, "other", False),
        ("C2", None, "CP", 2, "again", True),
        ("C3", None, "CP", 0, None, False),
        ("C4", None, "CP", 0, None, False),
    ]


def test_latest_per_account_and_recency(result):
    midnight = datetime(2024, 6, 30)
    after_midnight = datetime(2024, 6, 30, 0, 0, 1)
    rows = [
        ("VND", None, 9),
        ("USD", midnight, 5),
        ("EUR", midnight, 5),
        ("VND", midnight, None),
    ]
    ledger_rows = build_ledger_rows(
        *(("A", *row) for row in rows), ("A", "VND", after_midnight, 1)
    )
    assert result("latest_per_account", demand_ledger=ledger_rows) == [
        ("A", "USD", midnight, 5)
    ]
    ranked_rows = sorted(result("transactions_by_recency"))
    assert [row[1:3] for row in ranked_rows] == [(1, 5), (2, 2), (3, 3), (4, 4), (5, 1)]
