"""Tests for storage job outputs, idempotency and recovery from interrupted runs."""

import os
from contextlib import nullcontext
from datetime import date, timedelta
from pathlib import Path

import pytest

from depositlens import REPORT_RATES, Rates, deposit_report, open_tables
from depositlens.defaults import CLOSING_DATE
from depositlens.plans.book import get_balances_as_of
from depositlens.plans.ledger.transactions import (
    balance_history,
    balance_validity_intervals,
    ledger_up_to,
)
from depositlens.plans.report import batch
from depositlens.plans.report.batch import (
    rejected_requests,
    report_batch_run,
    open_reports_table,
)
from depositlens.plans.report.incremental import report_from_snapshots
from depositlens.plans.report.layout import REPORT_SCHEMA
from depositlens.plans.storage import (
    balances,
    ledger_files,
    loading,
    validation,
    working_copies,
)
from depositlens.sources.schemas import SchemaError
from depositlens.sources.tables import table_path
from tests.support.books import (
    WORKED_EXAMPLE,
    append_table_file,
    build_ledger_rows,
    add_row_numbers,
    write_dataset,
)
from tests.support.comparing import assert_matches_sql, to_multiset, collect_rows
from tests.support.metrics import measure_job
from tests.support.stopping import stopped_at


def test_load_copies_all_tables_and_reload_overwrites_atomically(
    spark, worked_book, odd_book, store_dir
):
    def assert_store_matches_source(data_dir):
        loaded_tables = open_tables(
            spark, loading.get_loaded_data_dir(spark, store_dir)
        )
        for name in loading.SOURCE_TABLES:
            source_df = open_tables(spark, data_dir).table(name)
            assert to_multiset(
                loaded_tables.table(name).select(source_df.columns)
            ) == to_multiset(source_df)

    loading.load_bank_tables(spark, worked_book, store_dir)
    with stopped_at("bank_tables/commit_no=1"):
        loading.load_bank_tables(spark, odd_book, store_dir)
    assert_store_matches_source(worked_book)
    loading.load_bank_tables(spark, odd_book, store_dir)
    assert_store_matches_source(odd_book)


def test_load_reports_missing_and_mistyped_columns(
    spark, worked_book, tmp_path, store_dir
):
    for name in WORKED_EXAMPLE.keys() - {"term_deposits"}:
        append_table_file(tmp_path, name, WORKED_EXAMPLE[name])
    term_df = open_tables(spark, worked_book).term
    invalid_df = term_df.drop("currency").withColumn(
        "amount", term_df.amount.cast("double")
    )
    invalid_df.write.parquet(table_path(str(tmp_path), "term_deposits"))

    with pytest.raises(
        SchemaError, match="term_deposits: currency is missing.*amount is double"
    ):
        loading.load_bank_tables(spark, str(tmp_path), store_dir)
    assert not list(Path(store_dir).iterdir())


def test_partitioned_inputs_are_read_with_declared_schema(spark, worked_book, tmp_path):
    term_df = open_tables(spark, worked_book).term
    writer = term_df.selectExpr("*", "'north' AS branch").write.partitionBy(
        "branch", "currency"
    )
    writer.parquet(table_path(str(tmp_path), "term_deposits"))
    assert to_multiset(open_tables(spark, str(tmp_path)).term) == to_multiset(term_df)


@pytest.mark.parametrize("month", ["last_day(txn_ts)", "trunc(loaded_ts, 'month')"])
def test_externally_defined_month_partition_drops_no_rows(
    spark, worked_book, tmp_path, month
):
    ledger_df = open_tables(spark, worked_book).ledger.selectExpr(
        "*", f"{month} AS txn_month"
    )
    ledger_df.write.partitionBy("txn_month").parquet(
        table_path(str(tmp_path), "demand_ledger")
    )
    actual_df, expected_df = (
        ledger_up_to(spark, d, "2024-03-15") for d in (str(tmp_path), worked_book)
    )
    assert to_multiset(actual_df) == to_multiset(expected_df)


def test_missing_column_raises_schema_error(spark, worked_book, tmp_path):
    renamed_df = open_tables(spark, worked_book).ledger.withColumnRenamed(
        "balance", "amount"
    )
    renamed_df.write.parquet(table_path(f"{tmp_path}/a folder", "demand_ledger"))
    with pytest.raises(SchemaError, match="demand_ledger: balance is missing"):
        ledger_up_to(spark, f"{tmp_path}/a folder")


def test_ledger_validation_quarantines_invalid_rows_and_is_idempotent(
    spark, odd_book, store_dir
):
    for _ in range(2):
        validation.ledger_validation(spark, odd_book, store_dir)
    valid_df = validation.read_valid_ledger(spark, store_dir)
    quarantined_df = validation.read_quarantined_ledger(spark, store_dir)
    ledger_df = open_tables(spark, odd_book).ledger
    assert to_multiset(valid_df) + to_multiset(
        quarantined_df.drop("verdict")
    ) == to_multiset(ledger_df)
    assert valid_df.count() == valid_df.dropna().count() > 0
    verdicts = {
        verdict for (verdict,) in collect_rows(quarantined_df.select("verdict"))
    }
    assert verdicts == {"no_account", "no_time", "bad_currency", "no_balance"}


def test_invalid_contracts_are_stored_with_all_columns(spark, worked_book, store_dir):
    validation.contract_validation(spark, worked_book, store_dir)
    assert collect_rows(validation.faulty_contracts(spark, store_dir).read()) == [
        (
            "term",
            5,
            "C2",
            "JPY",
            50,
            date(2023, 1, 1),
            date(2025, 1, 1),
            "unlisted_currency",
        )
    ]


def test_batch_stores_full_reports_and_rejection_reasons(spark, odd_book, store_dir):
    report_batch_run(spark, odd_book, store_dir)
    reports_df = open_reports_table(spark, store_dir).read()
    for request_id, dates in {
        3: ("2024-07-01", "2023-01-01"),
        4: ("2024-02-29",) * 2,
    }.items():
        lines_df = reports_df.where(reports_df.request_id == request_id).select(
            *REPORT_SCHEMA
        )
        assert to_multiset(lines_df) == to_multiset(
            deposit_report(spark, odd_book, *dates)
        )

    rejected_df = rejected_requests(spark, store_dir).read()
    reasons = dict(collect_rows(rejected_df.select("request_id", "reason")))
    assert sorted(reasons) == [7, 8, 9, 10, 11]
    assert reasons[11].startswith(
        "opening_date is missing; closing_date is not a real day"
    )


def test_batch_handles_four_years_of_daily_requests(spark, tmp_path):
    requests = [(n, date(2021, 1, 1) + timedelta(n), CLOSING_DATE) for n in range(1461)]
    data_dir = write_dataset(tmp_path, {**WORKED_EXAMPLE, "report_requests": requests})
    assert_matches_sql(report_batch_run(spark, data_dir), report_batch_run, data_dir)


def test_batch_restart_processes_only_pending_requests(spark, tmp_path, store_dir):
    dates = ("2023-12-31", "2024-06-30")
    data_dir = write_dataset(
        tmp_path, {**WORKED_EXAMPLE, "report_requests": [(1, *dates)]}
    )
    report_batch_run(spark, data_dir, store_dir)

    append_table_file(data_dir, "report_requests", [(2, *dates)])
    append_table_file(
        data_dir, "demand_ledger", build_ledger_rows(("A9", "VND", "2024-01-01", "5"))
    )
    with stopped_at("reports/commit_no=1"):
        report_batch_run(spark, data_dir, store_dir)
    reports_table = open_reports_table(spark, store_dir)
    assert to_multiset(reports_table.read().select("request_id")) == {(1,): 11}

    for _ in range(2):
        totals_df = report_batch_run(spark, data_dir, store_dir)
    assert to_multiset(reports_table.read().select("request_id")) == {
        (1,): 11,
        (2,): 11,
    }
    demand_by_request = dict(
        collect_rows(
            totals_df.where("section_no = 1").select("request_id", "closing_amount")
        )
    )
    assert demand_by_request[2] - demand_by_request[1] == 5


def test_decimal_overflow_rejects_only_affected_requests(
    spark, tmp_path, store_dir, monkeypatch
):
    monkeypatch.setattr(batch, "_DATE_PAIRS_PER_PASS", 2)
    ledger_rows = build_ledger_rows(
        ("A", "VND", "2024-01-01", 7),
        ("B", "USD", "2024-02-01", 10**12),
        ("B", "USD", "2024-03-01", 10**11),
        ("A", "VND", "2024-03-01", 1 - 25 * 10**14),
    )
    requests = [(month, "2023-12-31", f"2024-0{month}-15") for month in (1, 2, 3)]
    data_dir = write_dataset(
        tmp_path, {"demand_ledger": ledger_rows, "report_requests": requests}
    )
    totals_df = report_batch_run(spark, data_dir, store_dir)
    assert collect_rows(totals_df.where("section_no = 1")) == [(1, 1, 0, 7)]
    rejected_df = (
        rejected_requests(spark, store_dir).read().select("request_id", "reason")
    )
    assert dict(collect_rows(rejected_df)) == dict.fromkeys(
        (2, 3), "a figure overflows 18 digits"
    )

    with pytest.raises(ValueError, match="other rates"):
        report_batch_run(spark, data_dir, store_dir, Rates({"USD": 1}, fallback=1))


def test_snapshots_update_incrementally_after_ledger_appends(
    spark, tmp_path, store_dir
):
    backfill = balances.month_end_snapshot_backfill
    snapshots = balances.open_month_end_snapshots(spark, store_dir)
    data_dir = write_dataset(
        tmp_path, {"demand_ledger": build_ledger_rows(("A", "VND", "2024-06-10", 100))}
    )
    backfill(spark, data_dir, store_dir)

    def append_and_get_rewritten_months(txn_ts, balance):
        partitions_before = snapshots.folders()
        append_table_file(
            data_dir, "demand_ledger", [(9, "A", "VND", txn_ts, balance, "2024-08-10")]
        )
        assert_matches_sql(backfill(spark, data_dir, store_dir), backfill, data_dir)
        return sorted(
            month_end.month
            for month_end, _ in snapshots.folders().items() - partitions_before.items()
        )

    assert append_and_get_rewritten_months("2024-08-10", 900) == [8, 9, 10, 11, 12]
    assert append_and_get_rewritten_months("2024-04-02", 5) == [4, 5]
    assert append_and_get_rewritten_months("2024-06-01", 6) == []

    append_table_file(
        data_dir, "demand_ledger", build_ledger_rows(("late", "VND", "2023-02-02", 30))
    )
    for opening_date in ("2024-06-30", "2024-08-20"):
        report_rows = report_from_snapshots(
            spark, data_dir, store_dir, opening_date, "2024-09-15"
        ).collect()
        assert (
            report_rows
            == deposit_report(spark, data_dir, opening_date, "2024-09-15").collect()
        )
        assert report_rows[0].closing_amount == 930


@pytest.mark.parametrize("stop", ["ledger_files", "month_end_balances", None])
def test_file_corrected_after_interruption_leaves_no_stale_data(
    spark, tmp_path, store_dir, stop
):
    def run_report():
        return report_from_snapshots(spark, data_dir, store_dir).collect()

    data_dir = write_dataset(
        tmp_path, {"demand_ledger": build_ledger_rows(("A", "VND", "2023-06-10", 100))}
    )
    run_report()
    append_table_file(
        data_dir, "demand_ledger", build_ledger_rows(("A", "VND", "2024-03-01", 7000))
    )
    with stopped_at(f"{stop}/commit_no=1") if stop else nullcontext():
        run_report()

    corrected_dataset = {
        "demand_ledger": build_ledger_rows(("A", "VND", "2024-03-01", 70))
    }
    write_dataset(tmp_path / "corrected", corrected_dataset)
    content = (
        tmp_path / "corrected/demand_ledger.parquet/part-000.parquet"
    ).read_bytes()
    (tmp_path / "demand_ledger.parquet/part-001.parquet").write_bytes(content)
    report_rows = run_report()
    assert (report_rows, report_rows[0].closing_amount) == (
        deposit_report(spark, data_dir).collect(),
        70,
    )


def test_large_file_selection_does_not_inline_paths_in_query_plan(
    spark, tmp_path, store_dir, monkeypatch
):
    monkeypatch.setattr(ledger_files, "_MAX_NAMED_FILES", 2)
    for day in range(1, 10):
        append_table_file(
            tmp_path,
            "demand_ledger",
            build_ledger_rows(("A", "VND", f"2024-01-0{day}", day)),
        )
    ledger = ledger_files.LedgerFiles(spark, str(tmp_path), store_dir)
    selected_df = ledger.rows_in(
        ledger.files.where("file_path RLIKE 'part-00[1357]'")
    ).select("balance")
    assert sorted(collect_rows(selected_df)) == [(2,), (4,), (6,), (8,)]
    assert (
        "part-001" not in selected_df._jdf.queryExecution().optimizedPlan().toString()
    )
    assert ledger.rows_between(date(2024, 1, 2), date(2024, 1, 7)).count() == 5


def test_snapshots_are_rebuilt_when_ledger_is_replaced(
    spark, odd_book, worked_book, store_dir
):
    backfill = balances.month_end_snapshot_backfill
    backfill(spark, odd_book, store_dir)
    assert_matches_sql(backfill(spark, worked_book, store_dir), backfill, worked_book)


def test_new_month_is_built_from_previous_snapshot(spark, tmp_path, store_dir):
    backfill = balances.month_end_snapshot_backfill
    history_rows = build_ledger_rows(
        *((n % 5, "VND", "2024-03-01", n) for n in range(5000))
    )
    data_dir = write_dataset(tmp_path, {"demand_ledger": history_rows})
    backfill(spark, data_dir, store_dir, last="2024-11-30")

    new_rows = build_ledger_rows(
        (1, "VND", "2024-12-05", 1), ("late", "VND", "2024-01-01", 2)
    )
    append_table_file(data_dir, "demand_ledger", new_rows)
    december = date(2024, 12, 31)
    metrics = measure_job(
        spark, lambda: backfill(spark, data_dir, store_dir, december, december)
    )
    assert metrics.read < 500
    snapshot_df = (
        balances.open_month_end_snapshots(spark, store_dir)
        .read([december])
        .drop("month_end")
    )
    assert to_multiset(snapshot_df) == to_multiset(
        get_balances_as_of(open_tables(spark, data_dir), december)
    )


def test_backfill_writes_only_missing_months(spark, odd_book, store_dir):
    backfill = balances.month_end_snapshot_backfill
    snapshots = balances.open_month_end_snapshots(spark, store_dir)
    backfill(spark, odd_book, store_dir, first="2023-07-01", last="2024-01-01")
    committed_partitions = snapshots.folders()
    with stopped_at("month_end_balances/commit_no=1"):
        backfill(spark, odd_book, store_dir)
    assert snapshots.folders() == committed_partitions

    assert_matches_sql(backfill(spark, odd_book, store_dir), backfill, odd_book)
    assert committed_partitions.items() < snapshots.folders().items()
    june_df = snapshots.read([CLOSING_DATE])
    assert all("month_end=2024-06-30" in file for file in june_df.inputFiles())
    assert to_multiset(june_df.drop("month_end")) == to_multiset(
        get_balances_as_of(open_tables(spark, odd_book), CLOSING_DATE)
    )


def test_rebuild_overwrites_only_requested_month(
    spark, odd_book, worked_book, store_dir
):
    backfill = balances.month_end_snapshot_backfill
    backfill(spark, odd_book, store_dir, "2024-05-01", "2024-07-01")
    snapshots = balances.open_month_end_snapshots(spark, store_dir)
    partitions_before = snapshots.folders()
    new_tables = open_tables(spark, worked_book)
    backfill(spark, worked_book, store_dir, CLOSING_DATE, CLOSING_DATE, rebuild=True)
    assert [
        month_end
        for month_end, _ in snapshots.folders().items() - partitions_before.items()
    ] == [CLOSING_DATE]
    assert to_multiset(snapshots.read([CLOSING_DATE]).drop("month_end")) == to_multiset(
        get_balances_as_of(new_tables, CLOSING_DATE)
    )


@pytest.mark.parametrize(
    "dates", [("2024-07-01", "2023-12-30"), ("2024-06-29", "2024-06-30")]
)
def test_snapshot_report_on_loaded_tables_matches_direct_report(
    spark, odd_book, store_dir, dates
):
    loading.load_bank_tables(spark, odd_book, store_dir)
    loaded_dir = loading.get_loaded_data_dir(spark, store_dir)
    expected = collect_rows(deposit_report(spark, odd_book, *dates))
    assert (
        collect_rows(report_from_snapshots(spark, loaded_dir, store_dir, *dates))
        == expected
    )


def test_snapshot_report_skips_closed_month_partitions(spark, worked_book, store_dir):
    loading.load_bank_tables(spark, worked_book, store_dir)
    loaded_dir = loading.get_loaded_data_dir(spark, store_dir)
    dates = ("2023-12-31", "2024-05-01")
    report_from_snapshots(spark, loaded_dir, store_dir, *dates)

    # Corrupt every partition except the open month, so reading any of them would fail.
    for file in Path(loaded_dir.removeprefix("file:")).glob(
        "demand_ledger.parquet/*/*.parquet"
    ):
        if file.parent.name != "txn_month=2024-05-01":
            file_stat = file.stat()
            file.write_bytes(bytes(file_stat.st_size))
            os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    expected = collect_rows(deposit_report(spark, worked_book, *dates))
    assert (
        collect_rows(report_from_snapshots(spark, loaded_dir, store_dir, *dates))
        == expected
    )


def test_merge_recovers_from_interruption_and_is_idempotent(spark, odd_book, store_dir):
    merge = balances.balance_snapshot_merge
    table = balances.merged_balances(spark, store_dir)
    with stopped_at("merged_balances/commit_no=1"):
        merge(spark, odd_book, store_dir)
    assert set(collect_rows(table.read().select("merge_action"))) == {("kept",)}
    for _ in range(2):
        assert_matches_sql(merge(spark, odd_book, store_dir), merge, odd_book)
    assert table.added_by(2).isEmpty()


def test_vnd_restatement_is_idempotent(spark, odd_book, store_dir):
    source_rows = to_multiset(open_tables(spark, odd_book).term)
    first_run_df = working_copies.restate_foreign_contracts(spark, odd_book, store_dir)
    second_run_df = working_copies.restate_in_vnd(
        first_run_df, CLOSING_DATE, REPORT_RATES
    )
    assert (
        to_multiset(second_run_df.drop("was_updated"))
        == to_multiset(first_run_df.drop("was_updated"))
        != source_rows
    )
    assert to_multiset(open_tables(spark, odd_book).term) == source_rows


def test_savings_roll_forward_is_idempotent(spark, odd_book, store_dir):
    first_run_rows = to_multiset(
        working_copies.roll_savings_forward(spark, odd_book, store_dir)
    )
    savings_table = working_copies.customer_savings(spark, store_dir)
    source_tables = open_tables(spark, odd_book)
    working_copies.update_individual_savings(
        savings_table, source_tables.savings, CLOSING_DATE, REPORT_RATES
    )
    assert to_multiset(savings_table.read()) == first_run_rows


def test_balance_history_supports_as_of_lookup(spark, odd_book, store_dir):
    balance_validity_intervals(spark, odd_book, store_dir)
    as_of_ts = "TIMESTAMP_NTZ '2024-06-30 23:59:59.999999'"
    history_df = balance_history(spark, store_dir).read()
    actual_df = history_df.where(
        f"valid_from <= {as_of_ts} AND (valid_to IS NULL OR valid_to > {as_of_ts})"
    )
    expected_df = get_balances_as_of(open_tables(spark, odd_book), CLOSING_DATE).drop(
        "txn_ts"
    )
    assert to_multiset(actual_df.select(expected_df.columns)) == to_multiset(
        expected_df
    )


def test_type_codes_are_filled_from_names_idempotently(spark, tmp_path, store_dir):
    enterprise_types = add_row_numbers(
        ("L", "Ltd"), ("Z", "Ltd _ne"), ("O", "Ltd _ne"), (None, "Big Ltd one")
    )
    customers = [
        ("longest", None, "DN", None, "Big Ltd one"),
        ("unlisted", None, "DN", "??", "Small Ltd"),
        ("other case", None, "DN", "??", "small ltd"),
        ("listed", None, "DN", "Z", "Small Ltd"),
        ("no kind", None, None, "??", "Small Ltd"),
    ]
    data_dir = write_dataset(
        tmp_path, {"customers": customers, "enterprise_types": enterprise_types}
    )
    repaired_df = working_copies.repair_enterprise_types(spark, data_dir, store_dir)
    assert to_multiset(repaired_df.drop("account_id", "customer_kind")) == to_multiset(
        [
            ("longest", None, "O", "filled"),
            ("unlisted", "??", "L", "filled"),
            ("other case", "??", None, "unmatched"),
            ("listed", "Z", "Z", "kept"),
            ("no kind", "??", "??", "kept"),
        ]
    )
    stored_df = working_copies.retyped_customers(spark, store_dir).read()
    rerun_df = working_copies.fill_types_from_names(
        stored_df, open_tables(spark, data_dir).types
    )
    assert to_multiset(rerun_df["customer_id", "type_code"]) == to_multiset(
        stored_df["customer_id", "type_code"]
    )
