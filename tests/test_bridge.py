"""Tests for reconciling the legacy and corrected reports and attributing differences to defects."""

from decimal import Decimal

import pytest

from depositlens import Rates
from depositlens.defaults import CLOSING_DATE, OPENING_DATE
from depositlens.plans.report.bridge import (
    COUNTING_DEFECTS,
    LAYOUT_DEFECTS,
    report_defect_attribution,
)
from depositlens.plans.report.jobs import deposit_report, deposit_report_as_written

DEFECTS = LAYOUT_DEFECTS + COUNTING_DEFECTS


@pytest.mark.parametrize("book", ["sample_book", "odd_book", "empty_book"])
def test_bridge_reconciles_legacy_and_corrected_reports(spark, request, book):
    data_dir = request.getfixturevalue(book)
    legacy = deposit_report_as_written(spark, data_dir).collect()
    corrected = deposit_report(spark, data_dir, CLOSING_DATE, OPENING_DATE).collect()
    bridge = report_defect_attribution(spark, data_dir).collect()

    assert [(row.line_no, row.period_name, row.report_date) for row in bridge] == [
        (line.line_no, *period)
        for line in legacy
        for period in [("opening", CLOSING_DATE), ("closing", OPENING_DATE)]
    ]
    assert {row.corrected_line_no for row in bridge} == {
        line.line_no for line in corrected
    }
    for row in bridge:
        legacy_line = legacy[row.line_no - 1]
        corrected_line = corrected[row.corrected_line_no - 1]
        amount_column = f"{row.period_name}_amount"
        assert row.item == legacy_line.item
        assert legacy_line.item.replace("..", ".").replace(
            " ", ""
        ) == corrected_line.item.replace(" ", "")
        assert row.as_written_amount == (legacy_line[amount_column] or 0)
        assert row.corrected_amount == corrected_line[amount_column]
        assert (
            row.as_written_amount + sum(row[name] for name in DEFECTS)
            == row.corrected_amount
        )


def test_worked_example_attribution_per_defect(spark, worked_book):
    bridge = report_defect_attribution(
        spark, worked_book, OPENING_DATE, CLOSING_DATE
    ).collect()
    effects = {
        (row.line_no, row.period_name): {
            name: row[name] for name in DEFECTS if row[name]
        }
        for row in bridge
    }
    assert effects[1, "closing"] == {
        "whole_vnd_rounding": Decimal("-0.40"),
        "opening_total_reused": -670_000,
        "multiplied_balances": Decimal("-1700000.30"),
        "midnight_cutoff": 200 * 25_000,
    }
    assert effects[5, "opening"] == {}
    assert effects[7, "opening"] == {
        "split_foreign_line": 200 * 25_000,
        "unlisted_currencies": 50 * 20_000,
    }
    assert effects[10, "opening"] == {
        "multiplied_balances": -100,
        "unconverted_balances": 100 * 24_999,
        "unlisted_currencies": 50 * 19_999,
    }
    assert effects[12, "opening"] == {
        "repeated_type_lines": 11_000_000,
        "multiplied_balances": -1_000_000,
    }
    assert effects[15, "closing"] == {
        "one_currency_per_account": Decimal("200000.30"),
        "unconverted_balances": 20 * 24_999 + 10 * 32_999,
    }


def test_name_matching_is_attributed_only_to_section_three(spark, sample_book):
    bridge = (
        report_defect_attribution(spark, sample_book)
        .where("name_matching != 0")
        .collect()
    )
    assert any(row.item.startswith("III.") for row in bridge)
    assert all(row.item.startswith("III.") or row.line_no == 8 for row in bridge)


def test_legacy_rules_treat_newly_added_currency_as_unlisted(spark, worked_book):
    rates = Rates({"USD": 25_400, "EUR": 33_000, "JPY": 170}, fallback=20_000)
    bridge = report_defect_attribution(
        spark, worked_book, OPENING_DATE, CLOSING_DATE, rates
    )
    header = bridge.where("line_no = 4 AND period_name = 'opening'").first()
    assert {name: header[name] for name in DEFECTS if header[name]} == {
        "unlisted_currencies": 8500
    }
    legacy = deposit_report_as_written(
        spark, worked_book, OPENING_DATE, CLOSING_DATE, rates
    ).collect()
    assert (
        header.as_written_amount
        == legacy[3].opening_amount
        == 10_000_000 + 200 * 25_400
    )
