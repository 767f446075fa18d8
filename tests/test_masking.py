"""Test that a masked dataset produces the same report and contains no raw IDs, names or secret."""

from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import substring

from depositlens import deposit_report, open_tables
from depositlens.cli import build_parser
from depositlens.plans.storage import masking
from tests.support.books import WORKED_EXAMPLE, write_dataset
from tests.support.comparing import to_multiset, collect_rows

# Dummy value used only in tests.
SECRET = "made-up secret"


def test_masked_export_stores_no_pii_and_is_idempotent(spark, tmp_path, store_dir):
    named_customers = [
        (*row[:-1], "Made-up Name") for row in WORKED_EXAMPLE["customers"]
    ]
    data_dir = write_dataset(tmp_path, {**WORKED_EXAMPLE, "customers": named_customers})
    first_run = to_multiset(
        masking.masked_book_export(spark, data_dir, store_dir, SECRET)
    )
    token = sha256(f"{SECRET}:account_id:A2".encode()).hexdigest()
    assert first_run[("demand_ledger", "account_id", token, 2, 400)] == 1
    assert first_run[("customers", "account_id", token, 1, None)] == 1
    assert (
        to_multiset(masking.masked_book_export(spark, data_dir, store_dir, SECRET))
        == first_run
    )

    masked_dir = masking.get_masked_data_dir(spark, store_dir)
    assert collect_rows(deposit_report(spark, masked_dir)) == collect_rows(
        deposit_report(spark, data_dir)
    )
    assert to_multiset(open_tables(spark, masked_dir).types) == to_multiset(
        WORKED_EXAMPLE["enterprise_types"]
    )
    pii_values = {value for row in named_customers for value in (*row[:2], row[-1])} - {
        None
    }
    for file in filter(Path.is_file, Path(store_dir).rglob("*")):
        assert SECRET.encode() not in file.read_bytes()
        if file.suffix == ".parquet":
            assert all(
                pii_values.isdisjoint(row)
                for row in collect_rows(pq.ParquetFile(file).read())
            )


def test_export_fails_if_masking_changes_report(
    spark, worked_book, store_dir, monkeypatch
):
    monkeypatch.setattr(
        masking, "token", lambda column, secret: substring(column, 1, 1)
    )
    with pytest.raises(masking.MaskingError):
        masking.masked_book_export(spark, worked_book, store_dir)
    with pytest.raises(LookupError):
        masking.get_masked_data_dir(spark, store_dir)


def test_cli_reads_secret_from_file(tmp_path):
    (tmp_path / "secret").write_text(f"{SECRET}\n")
    argv = ["masked_book_export", "data", "--secret", str(tmp_path / "secret")]
    assert build_parser().parse_args(argv).secret == SECRET
