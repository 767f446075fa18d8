"""Tests that churn estimates stay within their error bound using only small persisted sketches."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from depositlens.functions.calendars import MonthEndCalendar
from depositlens.plans.customers.churn import (
    approx_depositor_churn,
    compute_churn,
    depositor_sketches,
)
from depositlens.sources.schemas import CONTRACTS, conform_to_schema, create_empty_df
from depositlens.sources.tables import BankTables
from tests.support.comparing import collect_rows, run_sql


@pytest.mark.parametrize("book", ["sample_book", "odd_book", "empty_book"])
def test_churn_is_exact_for_small_datasets(spark, request, book):
    data_dir = request.getfixturevalue(book)
    sql = """SELECT customer_id, start_date, maturity_date
        FROM (FROM savings_deposits UNION ALL FROM term_deposits)"""
    contracts = [row for row in collect_rows(run_sql(sql, data_dir)) if None not in row]
    depositors = {
        month_end: {
            customer_id
            for customer_id, start, end in contracts
            if start <= month_end < end
        }
        for month_end in MonthEndCalendar("2023-01-01", "2024-12-31").dates
    }
    assert sorted(collect_rows(approx_depositor_churn(spark, data_dir))) == [
        (
            opening,
            closing,
            len(before & after),
            len(after - before),
            len(before - after),
        )
        for (opening, before), (closing, after) in combinations(depositors.items(), 2)
    ]


def test_estimates_churn_for_million_depositors_from_bounded_sketches(spark, store_dir):
    # Four equal customer cohorts start one month apart, and each is active for two month ends.
    contracts = spark.range(2_000_000).selectExpr(
        "id AS contract_id",
        "id % 1000000 AS customer_id",
        "null AS currency",
        "null AS amount",
        "add_months(DATE '2023-12-15', int(id % 4)) AS start_date",
        "add_months(DATE '2024-02-15', int(id % 4)) AS maturity_date",
    )
    savings = conform_to_schema(contracts, CONTRACTS)
    term = create_empty_df(spark, CONTRACTS)
    tables = BankTables.from_frames(spark, savings_deposits=savings, term_deposits=term)
    approx_depositor_churn(spark, tables, store_dir, "2024-01-01", "2024-03-01")

    sketches = depositor_sketches(spark, store_dir)
    months = MonthEndCalendar("2024-01-01", "2024-03-01")
    assert sketches.read(months.dates).agg(F.max(length("sketch"))).first()[0] < 1 << 20
    january, february, march = months.dates
    for closing, exact_counts in {
        february: [250_000] * 3,
        march: [0, 500_000, 500_000],
    }.items():
        ((*_, retained, acquired, churned),) = collect_rows(
            compute_churn(sketches, [january, closing])
        )
        assert [retained, acquired, churned] == pytest.approx(
            exact_counts, abs=0.02 * sum(exact_counts)
        )
        assert [retained, acquired, churned] != exact_counts
