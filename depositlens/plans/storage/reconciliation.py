"""Row-level reconciliation of a ledger copy against its source, for migration sign-off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date, when

from depositlens.operators.differences import multiset_diff
from depositlens.plans.storage.loading import get_loaded_data_dir
from depositlens.sources.schemas import LEDGER_SCHEMA
from depositlens.sources.store import StoredTable, resolve_store_dir
from depositlens.sources.tables import Source, open_tables

MISSING = "missing"
EXTRA = "extra"


def ledger_differences(spark: SparkSession, store_dir: str) -> StoredTable:
    """Open the table of differences found by the latest reconciliation."""
    schema = {
        **LEDGER_SCHEMA,
        "source_count": "bigint",
        "copy_count": "bigint",
        "finding": "string",
    }
    return StoredTable(spark, f"{store_dir}/ledger_differences", schema)


def reconcile_ledger_copy(
    spark: SparkSession,
    data_dir: Source,
    copy_dir: Source | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Compare the ledger with a copy, and store every missing, extra or duplicated row.

    Rows are matched on all six columns using null-safe equality. A row is `missing` if it occurs
    fewer times in the copy than in the source and `extra` if it occurs more, so a modified row
    appears as one of each. Row order and file layout are ignored, and identical ledgers give an
    empty result. `copy_dir` defaults to the latest copy written to the store by `load_bank_tables`.
    """
    store_dir = resolve_store_dir(spark, store_dir)
    copy_dir = copy_dir or get_loaded_data_dir(spark, store_dir)
    source_df, copy_df = (
        open_tables(spark, s).ledger.select(*LEDGER_SCHEMA)
        for s in (data_dir, copy_dir)
    )
    # Ledgers are copied one load at a time, so mismatches tend to cluster by load date.
    diff_df = multiset_diff(source_df, copy_df, locality=to_date("loaded_ts"))
    diff_df = diff_df.withColumnsRenamed(
        {"left_count": "source_count", "right_count": "copy_count"}
    )
    finding = when(col("copy_count") < col("source_count"), MISSING).otherwise(EXTRA)
    diff_table = ledger_differences(spark, store_dir)
    diff_table.replace(diff_df.withColumn("finding", finding))
    return diff_table.read()
