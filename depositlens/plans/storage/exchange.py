"""Export and import the ledger as text extracts for exchange with other systems.

An extract is a directory containing `csv` and `fixed_width` subdirectories and a manifest. The
manifest defines the record layout and the extract name. It is written last, so an extract without
one is incomplete and cannot be imported.
"""

from __future__ import annotations

import json
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from depositlens.operators.rows import append
from depositlens.sources.extracts import (
    CSV,
    FILE_FORMATS,
    FIXED_WIDTH,
    OK,
    Layout,
    RecordEdit,
)
from depositlens.sources.fixed_width import SPLIT_BYTES
from depositlens.sources.folders import create_file, is_file, read_file
from depositlens.sources.schemas import LEDGER_SCHEMA, Schema, validate_columns
from depositlens.sources.scratch import new_scratch_path
from depositlens.sources.store import PARTIAL_COMMIT, ParquetCommits, resolve_store_dir
from depositlens.sources.tables import Source, open_tables

MANIFEST_FILENAME = "manifest.json"

_RECORD_SCHEMA: Schema = {"file_format": "string", "verdict": "string", **LEDGER_SCHEMA}


class ImportedLedger(ParquetCommits):
    """Valid rows and quarantined malformed records from all imported extracts.

    Both are written in one atomic commit per extract, keyed by the extract name. Even if a job
    fails, an extract is in both tables or in neither, and it is never imported twice.
    """

    # The table stores one copy of the ledger per format, so favour compression ratio over speed.
    compression = "zstd"

    def __init__(self, spark: SparkSession, store_dir: str):
        schema = {**_RECORD_SCHEMA, "reason": "string", "raw_record": "string"}
        super().__init__(
            spark, f"{store_dir}/imported_ledger", schema, ["verdict", "file_format"]
        )

    def rows(self, file_format: str) -> DataFrame:
        """Return the valid ledger rows imported from `file_format`."""
        is_valid_in_format = (col("verdict") == OK) & (
            col("file_format") == file_format
        )
        return self._stored().where(is_valid_in_format).select(*LEDGER_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the malformed records with their raw text and rejection reason."""
        malformed_df = self._stored().where(col("verdict") != OK)
        return malformed_df.select(
            "file_format", "verdict", "txn_id", "reason", "raw_record"
        )

    def records(self) -> DataFrame:
        """Return all records with their format and verdict. Malformed ones keep only `txn_id`."""
        return self._stored().select(*_RECORD_SCHEMA)

    def take_in(self, extract_dir: str, split_bytes: int = SPLIT_BYTES) -> None:
        """Validate and ingest an extract's records, unless it has already been imported."""
        if not is_file(self.spark, f"{extract_dir}/{MANIFEST_FILENAME}"):
            raise FileNotFoundError(
                f"{extract_dir} has no {MANIFEST_FILENAME}, so it is no whole extract"
            )
        manifest = json.loads(
            read_file(self.spark, f"{extract_dir}/{MANIFEST_FILENAME}")
        )
        marker = f"_EXTRACT-{sha256(manifest['name'].encode()).hexdigest()}"
        if any(
            is_file(self.spark, f"{c.folder}/{marker}") for c in self.live_commits()
        ):
            return
        layout = Layout(manifest["fields"], manifest["widths"])
        validate_columns("demand_ledger", layout.schema)

        def read_and_validate(file_format: str) -> DataFrame:
            path = f"{extract_dir}/{file_format}"
            parsed_df = layout.read(self.spark, path, file_format, split_bytes)
            return parsed_df.withColumn("file_format", lit(file_format))

        is_valid = col("verdict") == OK
        sanitized_cols = {
            name: when(is_valid, col(name))
            for name in LEDGER_SCHEMA
            if name != "txn_id"
        }
        with self.committing(PARTIAL_COMMIT) as commit_dir:
            self._write(
                append(*map(read_and_validate, manifest["formats"])).withColumns(
                    sanitized_cols
                ),
                commit_dir,
            )
            create_file(self.spark, f"{commit_dir}/{marker}")

    def _stored(self) -> DataFrame:
        return self._scan([commit.folder for commit in self.live_commits()])


def export_ledger_extracts(
    spark: SparkSession,
    data_dir: Source,
    extract_dir: str | None = None,
    *,
    edit: RecordEdit | None = None,
) -> DataFrame:
    """Export the full ledger as CSV and fixed-width text, and return the record count of each.

    `extract_dir` must be a new directory. Fields are sized to the ledger's longest values, so
    nothing is truncated. Python callers can pass `edit` to transform each record's text as it is
    written, which avoids a second copy of files several times the size of the ledger. Widths are
    measured during the CSV write, so they are only available to `edit` for fixed-width records.
    """
    extract_dir = extract_dir or new_scratch_path(spark, "extract")
    ledger_df = open_tables(spark, data_dir).ledger
    layout = Layout.fitting(
        ledger_df, LEDGER_SCHEMA, csv_path=f"{extract_dir}/{CSV}", edit=edit
    )
    layout.write(ledger_df, f"{extract_dir}/{FIXED_WIDTH}", FIXED_WIDTH, edit)
    count_dfs = []
    for file_format in FILE_FORMATS:
        path = f"{extract_dir}/{file_format}"
        columns = lit(path).alias("path"), count("*").alias("record_count")
        count_dfs.append(spark.read.text(path).select(*columns))
    manifest = {
        "name": uuid4().hex,
        "formats": FILE_FORMATS,
        "fields": layout.schema,
        "widths": layout.widths,
    }
    create_file(
        spark,
        f"{extract_dir}/{MANIFEST_FILENAME}",
        json.dumps(manifest, indent=2).encode(),
    )
    return append(*count_dfs)


def import_ledger_extracts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Import the extract in `data_dir` and quarantine malformed records with a reason.

    A record is `incomplete` if fields are missing and `bad_value` if a field does not match its
    type; nulls are `ok`. Re-importing an extract is a no-op. Returns all records in the store.
    """
    imported_ledger = ImportedLedger(spark, resolve_store_dir(spark, store_dir))
    imported_ledger.take_in(data_dir, split_bytes)
    return imported_ledger.records()
