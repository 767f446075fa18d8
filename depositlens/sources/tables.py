"""Readers for the bank's source tables, each stored as a `<name>.parquet` file or directory."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, lru_cache, partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from depositlens.sources.folders import get_file_version, is_file, glob_paths
from depositlens.sources.schemas import (
    LEDGER_MONTH,
    TABLE_SCHEMAS,
    Schema,
    validate_columns,
    to_ddl,
)
from depositlens.sources.scratch import materialize

# Marker file present in a ledger directory that this library partitioned by `LEDGER_MONTH`.
BY_MONTH_MARKER = "_PARTITIONED_BY_TXN_MONTH"

FILE: Schema = {
    "file_path": "string",
    "file_size": "bigint",
    "file_modification_time": "timestamp",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's declared columns, raising `SchemaError` if any is missing from its files.

    A ledger also keeps its month column if the partition marker is present. Without the marker, a
    column of that name could mean something else, and filtering on it would drop rows.
    """
    schema = TABLE_SCHEMAS[name]
    path = table_path(data_dir, name)
    df = spark.read.schema(to_ddl(schema)).parquet(path)
    if files := df._jdf.inputFiles():
        file_columns = _read_column_names(
            spark, path, get_file_version(spark, files[0])
        )
        validate_columns(
            name,
            {
                column: dtype
                for column, dtype in schema.items()
                if column in file_columns
            },
        )
    is_month_partitioned = LEDGER_MONTH in df.columns and is_file(
        spark, f"{path}/{BY_MONTH_MARKER}"
    )
    return df.select(*schema, *[LEDGER_MONTH] * is_month_partitioned)


@lru_cache(maxsize=64)
def _read_column_names(
    spark: SparkSession, path: str, version: tuple
) -> frozenset[str]:
    """Return lowercase column names, cached per file `version` as inference runs a Spark job."""
    return frozenset(map(str.lower, spark.read.parquet(path).columns))


def is_file_backed(df: DataFrame) -> bool:
    """Return whether `df` exposes file metadata, which stored tables do and views do not."""
    try:
        df.metadataColumn("_metadata")
    except AnalysisException:
        return False
    return True


def table_files(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Return the `FILE` metadata columns for each of a table's current files.

    Files in a data directory are listed without being opened. A catalog table's files can be
    anywhere, so they are found by a scan that reads no data columns and omits files with no rows.
    """
    columns = [f"_metadata.{column}" for column in FILE]
    if not isinstance(source, BankTables):
        return (
            spark.read.format("binaryFile")
            .load(table_path(source, name))
            .select(*columns)
        )
    if not is_file_backed(source.table(name)):
        raise ValueError(
            f"{name} must be a table of files, so that its new rows can be told apart"
        )
    return materialize(source.table(name).select(*columns).distinct(), "table-files")


def list_available_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the names of the non-empty tables in the data directory."""
    existing_tables = (
        name for name in TABLE_SCHEMAS if glob_paths(spark, table_path(data_dir, name))
    )
    return [
        name
        for name in existing_tables
        if not read_table(spark, data_dir, name).isEmpty()
    ]


def validate_table_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise unless the files contain the declared columns with exactly the declared types."""
    validate_columns(name, dict(spark.read.parquet(table_path(data_dir, name)).dtypes))


class BankTables:
    """The jobs' input tables. Each is loaded lazily, so unused tables need not exist."""

    def __init__(self, spark: SparkSession, load_table: Callable[[str], DataFrame]):
        self.spark = spark
        self.table = cache(load_table)

    @classmethod
    def from_frames(cls, spark: SparkSession, **dataframes: DataFrame) -> BankTables:
        """Create an instance from DataFrames keyed by table name, such as catalog tables."""
        for name, df in dataframes.items():
            validate_columns(name, dict(df.dtypes))
        return cls(spark, lambda name: dataframes[name].select(*TABLE_SCHEMAS[name]))

    def with_ledger(self, ledger: DataFrame) -> BankTables:
        """Return a copy with the ledger table replaced by `ledger`."""
        return BankTables(
            self.spark,
            lambda name: ledger if name == "demand_ledger" else self.table(name),
        )

    @property
    def ledger(self) -> DataFrame:
        """Payment account transactions, each with its resulting balance."""
        return self.table("demand_ledger")

    @property
    def savings(self) -> DataFrame:
        """Savings deposit contracts, mostly held by individuals."""
        return self.table("savings_deposits")

    @property
    def term(self) -> DataFrame:
        """Term deposit contracts, mostly held by organisations."""
        return self.table("term_deposits")

    @property
    def customers(self) -> DataFrame:
        """Customer records. A customer may have multiple records, and an account multiple holders."""
        return self.table("customers")

    @property
    def types(self) -> DataFrame:
        """Enterprise types, one per line of the report's third section."""
        return self.table("enterprise_types")

    @property
    def quotes(self) -> DataFrame:
        """Exchange rates by date."""
        return self.table("fx_rates")

    @property
    def requests(self) -> DataFrame:
        """Queued report requests, with their dates as raw user input."""
        return self.table("report_requests")


# Input to a batch job: a data directory path, or tables from any other source.
Source = str | BankTables


def open_tables(spark: SparkSession, source: Source) -> BankTables:
    """Open the tables in a data directory. A `BankTables` instance is returned unchanged."""
    if isinstance(source, BankTables):
        return source
    return BankTables(spark, partial(read_table, spark, source))


def open_table_streams(
    spark: SparkSession, data_dir: str, max_batch_bytes: int
) -> BankTables:
    """Open the tables as file streams. Each micro-batch reads at least one file."""

    def read_table_stream(name: str) -> DataFrame:
        schema = TABLE_SCHEMAS[name]
        path = table_path(data_dir, name)
        if is_file(spark, path):
            # The streaming file source accepts a single file only through a glob pattern.
            path = table_path(data_dir, f"{{{name}}}")
        reader = spark.readStream.schema(to_ddl(schema)).option(
            "maxBytesPerTrigger", max_batch_bytes
        )
        return reader.parquet(path).select(*schema)

    return BankTables(spark, read_table_stream)
