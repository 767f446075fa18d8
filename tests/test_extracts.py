"""Tests for text extracts: lossless round trips, input splits and malformed record quarantine."""

import json
from io import BytesIO

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyarrow.fs import FileSystem
from pyspark.sql.functions import concat, lit

from depositlens import open_tables
from depositlens.plans.storage.exchange import (
    ImportedLedger,
    export_ledger_extracts,
    import_ledger_extracts,
)
from depositlens.sources import fixed_width, schemas
from depositlens.sources.extracts import CSV, FILE_FORMATS, FIXED_WIDTH, Layout
from depositlens.sources.fixed_width import read_lines_in_range, read_fixed_width
from tests.support.books import write_dataset
from tests.support.comparing import to_multiset, collect_rows
from tests.support.metrics import measure_job
from tests.support.stopping import stopped_at

TEXTS = [
    None,
    "",
    " ",
    " 007 ",
    '"',
    '""',
    'a,"b",c',
    "\r\n",
    "\\",
    '\\"',
    "%0A",
    "%null",
    "#",
]
TEXTS += ["null", "\0\t", "VNĐ", "Hộ", "😀", " \x85﻿", "x" * 300]
TIMES = [None, "0001-01-01", "2024-09-08 00:30:00.000001", "9999-12-31 23:59:59.999999"]
AMOUNTS = [None, "0", "-0.01", "9999999999999999.99", "-9999999999999999.99"]
LEDGER = [
    (n - 2**63, text, TEXTS[-n], TIMES[n % 4], AMOUNTS[n % 5], "2024-01-01")
    for n, text in enumerate(TEXTS)
] * 2
LAYOUT = Layout(
    {"id": "bigint", "name": "string", "sum": "decimal(4,2)"},
    {"id": 3, "name": 5, "sum": 6},
)


def test_extract_round_trips_and_import_is_idempotent(spark, tmp_path, store_dir):
    data_dir = write_dataset(tmp_path, {"demand_ledger": LEDGER})
    extract_dir = f"{tmp_path}/an extract"
    counts_df = export_ledger_extracts(spark, data_dir, extract_dir)
    assert collect_rows(counts_df.select("record_count")) == [(len(LEDGER),)] * 2
    with stopped_at("imported_ledger/commit_no=0"):
        import_ledger_extracts(spark, extract_dir, store_dir)
    for _ in range(2):
        import_ledger_extracts(spark, extract_dir, store_dir, split_bytes=9000)

    imported = ImportedLedger(spark, store_dir)
    for file_format in FILE_FORMATS:
        assert to_multiset(imported.rows(file_format)) == to_multiset(
            open_tables(spark, data_dir).ledger
        )
    assert imported.quarantine().isEmpty()
    with pytest.raises(FileNotFoundError, match="no whole extract"):
        import_ledger_extracts(spark, data_dir, store_dir)


def test_malformed_records_are_quarantined_with_raw_text(
    spark, tmp_path, worked_book, store_dir
):
    export_ledger_extracts(spark, worked_book, f"{tmp_path}/extract")
    # Both records are intentionally malformed.
    invalid_date_record = '77,"A","VND",2023-02-29 00:00:00,1.00,'
    (tmp_path / "extract/csv/more.txt").write_text(invalid_date_record)
    (tmp_path / "extract/fixed_width/more.txt").write_text("      78  \n")
    records_df = import_ledger_extracts(spark, f"{tmp_path}/extract", store_dir)
    assert [row[3:] for row in collect_rows(records_df.where("txn_id > 8"))] == [
        (None,) * 5
    ] * 2
    assert sorted(
        collect_rows(ImportedLedger(spark, store_dir).quarantine().drop("file_format"))
    ) == [
        ("bad_value", 77, "txn_ts is not a timestamp_ntz", invalid_date_record),
        ("incomplete", 78, "has 1 of 6 fields", "      78  "),
    ]


def test_export_applies_edit_hook_to_records(spark, tmp_path, worked_book):
    def add_prefix(record, file_format, layout):
        return concat(lit(f"{file_format} {len(layout.widths)} "), record)

    export_ledger_extracts(spark, worked_book, f"{tmp_path}/plain")
    export_ledger_extracts(spark, worked_book, f"{tmp_path}/edited", edit=add_prefix)
    for file_format in FILE_FORMATS:
        unedited_df = spark.read.text(f"{tmp_path}/plain/{file_format}")
        expected = to_multiset(unedited_df.selectExpr(f"'{file_format} 6 ' || value"))
        assert (
            expected
            and to_multiset(spark.read.text(f"{tmp_path}/edited/{file_format}"))
            == expected
        )


def test_export_scans_ledger_once_per_format(spark, tmp_path):
    data_dir = write_dataset(tmp_path, {"demand_ledger": LEDGER})

    def export_without_counting():
        return export_ledger_extracts(spark, data_dir, f"{tmp_path}/extract").limit(0)

    assert measure_job(spark, export_without_counting).read == len(FILE_FORMATS) * len(
        LEDGER
    )


@pytest.mark.parametrize(
    "rows", [LEDGER, [(None,) * 6] * 2, []], ids=["odd", "nulls", "empty"]
)
def test_widths_measured_during_write_match_separate_scan(
    spark, tmp_path, store_dir, rows
):
    data_dir = write_dataset(tmp_path, {"demand_ledger": rows})
    ledger_df = open_tables(spark, data_dir).ledger
    export_ledger_extracts(spark, data_dir, f"{tmp_path}/extract")
    widths = json.loads((tmp_path / "extract/manifest.json").read_text())["widths"]
    assert list(widths.items()) == list(
        Layout.fitting(ledger_df, schemas.LEDGER_SCHEMA).widths.items()
    )
    assert widths["account_id"] == (302 if rows is LEDGER else 8)

    records_df = import_ledger_extracts(spark, f"{tmp_path}/extract", store_dir)
    assert to_multiset(
        records_df.where("verdict = 'ok'").select(ledger_df.columns)
    ) == to_multiset(ledger_df.union(ledger_df))


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_records_are_validated_independently(spark, tmp_path, file_format):
    # All records except the first and last are intentionally malformed.
    cases = [
        (b'1," a",1.5', b'  1 " a"   1.5', 1, "ok", None),
        (b"2", b"  2", 2, "incomplete", "has 1 of 3 fields"),
        (b'3,"open,1', b'  3"open 1', 3, "incomplete", "has 2 of 3 fields"),
        (b"4,,,", b"  4            ", 4, "bad_value", "has more than 3 fields"),
        (b"5,,n/a", b"  5        n/a", 5, "bad_value", "sum is not a decimal(4,2)"),
        (b"6,,0.005", b"  6      0.005", 6, "bad_value", "sum is not a decimal(4,2)"),
        (b"7,,100", b"  7        100", 7, "bad_value", "sum is not a decimal(4,2)"),
        (b'8,"%",', b'  8  "%"      ', 8, "bad_value", "name is not a string"),
        (b'9,"\xff",', b'  9  "\xff"      ', 9, "bad_value", "is not UTF-8 text"),
        (b"1.0,,", b"1.0           ", None, "bad_value", "id is not a bigint"),
        (b'11,"",', b' 11   ""      ', 11, "ok", None),
    ]
    lines = (case[0 if file_format == CSV else 1] for case in cases)
    (tmp_path / "records.txt").write_bytes(b"\xef\xbb\xbf" + b"\r\n".join(lines))
    validated_df = LAYOUT.read(spark, str(tmp_path), file_format)
    assert collect_rows(validated_df.select("id", "verdict", "reason")) == [
        case[2:] for case in cases
    ]


def test_oversized_value_raises_instead_of_truncating(spark, tmp_path):
    with pytest.raises(Exception, match="name does not fit in 5 characters"):
        LAYOUT.write(
            spark.sql("SELECT 1 id, 'four' name, 0 sum"), f"{tmp_path}/out", FIXED_WIDTH
        )


@given(
    st.lists(st.text("a😀 ").map(str.encode), min_size=1),
    st.integers(1, 30),
    st.booleans(),
)
def test_each_line_is_read_once_for_any_split_size(
    lines, split_size, has_trailing_newline
):
    content = b"\r\n".join(lines) + b"\n" * (has_trailing_newline or not lines[-1])
    ranges = [
        (start, min(start + split_size, len(content)))
        for start in range(0, len(content), split_size)
    ]
    blocks = (
        block
        for bounds in ranges
        for block in read_lines_in_range(BytesIO(content), *bounds)
    )
    assert sum(blocks, []) == lines


@pytest.fixture
def numbered_file(tmp_path):
    names = ("é😀", '""', "", "zz")
    lines = (f"{n:4}{names[n % 4]:>3}\n" for n in range(1000, 2000))
    (tmp_path / "records.txt").write_text("".join(lines), "utf-8")
    return f"{tmp_path}/records.txt", {"number": 4, "name": 3}


def test_split_reads_and_hadoop_fallback_return_same_rows(
    spark, numbered_file, monkeypatch
):
    expected = to_multiset(read_fixed_width(spark, *numbered_file))
    split_df = read_fixed_width(spark, *numbered_file, split_bytes=1001)
    assert (len(expected), split_df.rdd.getNumPartitions(), to_multiset(split_df)) == (
        1000,
        9,
        expected,
    )

    monkeypatch.setattr(
        fixed_width, "_locate", lambda _: FileSystem.from_uri("unknown:/")
    )
    assert to_multiset(read_fixed_width(spark, *numbered_file)) == expected


def test_filters_are_pushed_down_when_enabled(spark, configure, numbered_file):
    def read_filtered():
        condition = "name IN ('', 'zz') AND number >= '1900' AND int(number) % 10 != 9"
        return read_fixed_width(spark, *numbered_file, push_filters=True).where(
            condition
        )

    configure({"spark.sql.python.filterPushdown.enabled": "true"})
    assert (read_filtered().count(), measure_job(spark, read_filtered).read) == (40, 50)


def test_filters_do_not_leak_between_queries_by_default(
    spark, configure, numbered_file
):
    configure({"spark.sql.python.filterPushdown.enabled": "true"})
    records_df = read_fixed_width(spark, *numbered_file)
    filtered_df = records_df.where("name = 'zz'")
    assert (filtered_df.count(), records_df.count()) == (250, 1000)
    assert (
        filtered_df.union(records_df.where("name IS NULL AND number < '1100'")).count()
        == 275
    )
