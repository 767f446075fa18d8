"""Tests that the CLI exposes every job and forwards its options."""

import csv
import re
from decimal import Decimal
from pathlib import Path

import pytest

from depositlens import Cutoff, Rates, open_tables
from depositlens.catalog import discover_jobs
from depositlens.cli import build_parser, main
from depositlens.sources.schemas import SchemaError
from depositlens.streaming.feeds import StreamOptions

pytestmark = pytest.mark.usefixtures("spark")


def test_every_job_has_a_command():
    parser = build_parser()
    assert all(
        parser.parse_args([name, "data"]).job is job
        for name, job in discover_jobs().items()
    )


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8")
    assert sorted(re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE)) == list(
        discover_jobs()
    )


def test_options_are_parsed_by_type():
    parse = build_parser().parse_args
    assert (
        parse(["ledger_up_to", "data", "--cutoff", "midnight"]).cutoff
        is Cutoff.MIDNIGHT
    )
    stream_args = parse(["stream_latest_balance", "data", "--pace", "poll_seconds=60"])
    assert stream_args.pace == StreamOptions(poll_seconds=60)
    report_args = parse(["deposit_report", "data", "--rates", "JPY=170.5,fallback=1"])
    assert report_args.rates == Rates(
        {"USD": 25000, "EUR": 33000, "JPY": Decimal("170.5")}, 1
    )


@pytest.mark.parametrize(
    ("option", "value", "complaint"),
    [
        ("--opening", "31/12/2023", "YYYY-MM-DD"),
        ("--rates", "USD", "NAME=VALUE"),
        ("--rates", "USD=much", "must be numbers"),
    ],
)
def test_invalid_options_exit_with_error_message(capsys, option, value, complaint):
    with pytest.raises(SystemExit):
        main(["deposit_report", "data", option, value])
    assert complaint in capsys.readouterr().err.splitlines()[-1]


def test_result_is_printed(worked_book, capsys):
    main(["term_by_currency", worked_book, "--closing", "2024-12-31"])
    assert "4300000.00" in capsys.readouterr().out


def test_missing_column_raises_schema_error(spark, worked_book, tmp_path):
    ledger_df = open_tables(spark, worked_book).ledger
    ledger_df.drop("balance").write.parquet(f"{tmp_path}/demand_ledger.parquet")
    with pytest.raises(SchemaError, match="balance is missing"):
        main(["demand_by_currency", str(tmp_path)])


def test_report_is_exported_with_display_headers(worked_book, tmp_path):
    args = [
        "report_for_print",
        worked_book,
        "--output",
        f"{tmp_path}/out",
        "--format",
        "csv",
    ]
    main(args)
    (csv_path,) = (tmp_path / "out").glob("*.csv")
    rows = list(csv.DictReader(csv_path.read_text("utf-8").splitlines()))
    assert [row["line_no"] for row in rows] == [str(number) for number in range(1, 12)]
    assert (rows[3]["TIÊU CHÍ CHUNG"], rows[3]["SỐ TIỀN 1"]) == (" ", "16000000.00")

    with pytest.raises(Exception, match="already exists"):
        main(args)
