"""Read and publish tables by name in the session catalog.

Every table created here is external: the catalog stores only the location, so dropping a table or
changing its location never deletes data files.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from hashlib import sha256

from pyspark.sql import SparkSession

from depositlens.sources.folders import glob_paths, qualify_path
from depositlens.sources.schemas import Schema, SchemaError, to_ddl
from depositlens.sources.store import DatePartitionedTable
from depositlens.sources.tables import BankTables, table_path

# Table comments mark ownership, so a rerun can tell its own tables from others of the same name.
_REGISTERED_COMMENT = "Input registered by depositlens"
_PUBLISHED_COMMENT = "Published by depositlens"


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database at `location` if it does not already exist."""
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER({name}) LOCATION {folder}",
        name=name,
        folder=qualify_path(spark, location),
    )


def get_or_create_store_database(
    spark: SparkSession, store_dir: str, name: str | None = None
) -> str:
    """Create the store's database if needed and return its name.

    The default name is derived from a hash of `store_dir`.
    """
    name = name or f"depositlens_{sha256(store_dir.encode()).hexdigest()[:16]}"
    create_database(spark, name, f"{store_dir}/database")
    return name


def register_tables(
    spark: SparkSession, data_dir: str, database: str, input_tables: Iterable[str]
) -> dict[str, str]:
    """Register input tables from `data_dir` in `database`, and return their qualified names.

    An earlier registration is replaced. Any other table of the same name raises a `ValueError`.
    """
    catalog_names = {table: f"{database}.{table}" for table in input_tables}
    for table, name in catalog_names.items():
        path = qualify_path(spark, table_path(data_dir, table))
        if not glob_paths(spark, path):
            raise SchemaError(f"table {table} is missing from {data_dir}")
        if _owned_table_exists(spark, name, _REGISTERED_COMMENT):
            spark.sql("DROP TABLE IDENTIFIER({name})", name=name)
        spark.catalog.createTable(
            name, path, "parquet", description=_REGISTERED_COMMENT
        )
        # A partitioned table reads as empty until its partitions are registered in the catalog.
        if any(column.isPartition for column in spark.catalog.listColumns(name)):
            spark.catalog.recoverPartitions(name)
    return catalog_names


def catalog_tables(spark: SparkSession, catalog_names: Mapping[str, str]) -> BankTables:
    """Open input tables by their catalog names, such as `{"customers": "crm.clients"}`.

    A missing table, or a missing or mistyped column, raises a `SchemaError` that names it.
    """
    if missing := [
        name for name in catalog_names.values() if not spark.catalog.tableExists(name)
    ]:
        raise SchemaError(f"the catalog has no table {', '.join(missing)}")
    dfs_by_table = {table: spark.table(name) for table, name in catalog_names.items()}
    return BankTables.from_frames(spark, **dfs_by_table)


def publish_partitions(table: DatePartitionedTable, name: str) -> None:
    """Point each date partition of a catalog table at that date's current directory.

    Each partition switches atomically, so readers never see a mix of a date's old and new rows.
    All stored dates are republished, which also repairs a catalog left stale by an interrupted run.
    """
    layout_ddl = f"PARTITIONED BY ({table.date_column})"
    create_table_if_not_exists(table.spark, name, table.schema, layout_ddl, table.path)
    for partition_date, location in table.folders().items():
        set_partition_location(
            table.spark, name, f"{table.date_column} = '{partition_date}'", location
        )


def create_table_if_not_exists(
    spark: SparkSession, name: str, schema: Schema, layout_ddl: str, path: str
) -> None:
    """Create a Parquet table with the clauses in `layout_ddl`, unless an earlier run created it."""
    if not _owned_table_exists(spark, name, _PUBLISHED_COMMENT):
        spark.sql(
            f"CREATE TABLE IDENTIFIER({{name}}) ({to_ddl(schema)}) USING parquet {layout_ddl}"
            " COMMENT {comment} LOCATION {folder}",
            name=name,
            comment=_PUBLISHED_COMMENT,
            folder=qualify_path(spark, path),
        )


def set_partition_location(
    spark: SparkSession, name: str, partition_spec: str, location: str
) -> None:
    """Set the location of a partition, such as `day = '2024-06-30'`, adding it if needed."""
    for clause in (
        f"ADD IF NOT EXISTS PARTITION ({partition_spec})",
        f"PARTITION ({partition_spec}) SET",
    ):
        statement = f"ALTER TABLE IDENTIFIER({{name}}) {clause} LOCATION {{folder}}"
        spark.sql(statement, name=name, folder=location)


def _owned_table_exists(spark: SparkSession, name: str, expected_comment: str) -> bool:
    """Return whether the table exists.

    Raise a `ValueError` if it exists but is not an external table with the expected comment.
    """
    if not spark.catalog.tableExists(name):
        return False
    existing_table = spark.catalog.getTable(name)
    if (existing_table.description, existing_table.tableType) != (
        expected_comment,
        "EXTERNAL",
    ):
        raise ValueError(f"the name {name} is taken by another table")
    return True
