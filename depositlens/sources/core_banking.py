"""Read the report's input tables from the core banking database schema."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from depositlens.sources.schemas import TABLE_SCHEMAS
from depositlens.sources.tables import BankTables

# Mappings from the report's table and column names to those in the source database.
_CONTRACT_COLUMNS = {
    "customer_id": "MA_KHACHHANG",
    "currency": "LOAITIEN",
    "amount": "SOTIEN",
    "start_date": "NGAY_GUI",
    "maturity_date": "NGAY_DENHAN",
}
SOURCE_NAMES = {
    "demand_ledger": (
        "TIENGUI_THANHTOAN",
        {
            "account_id": "MA_TAIKHOAN_THANHTOAN",
            "currency": "LOAI_TIEN",
            "txn_ts": "THOIGIAN_GIAODICH",
            "balance": "SODU_CUOI",
        },
    ),
    "savings_deposits": ("TIENGUI_TIETKIEM", _CONTRACT_COLUMNS),
    "term_deposits": ("TIENGUI_COKYHAN", _CONTRACT_COLUMNS),
    "customers": (
        "KHACHHANG",
        {
            "customer_id": "MA_KHACHHANG",
            "account_id": "MA_TAIKHOAN_THANHTOAN",
            "customer_kind": "MA_LOAI_KHACHHANG",
            "type_code": "MA_LOAIHINH_KHACHHANG",
        },
    ),
    "enterprise_types": (
        "LOAIHINH_DOANHNGHIEP",
        {
            "type_id": "ID",
            "type_code": "MA_LOAIHINH_DOANHNGHIEP",
            "type_name": "TEN_LOAIHINH_DOANHNGHIEP",
        },
    ),
}


def core_banking_tables(
    spark: SparkSession, read_table: Callable[[str], DataFrame]
) -> BankTables:
    """Return inputs for `build_report` from the database or a copy, with columns renamed and cast.

    `read_table` loads a table by its source name, for example `spark.table` or a JDBC reader. The
    database has no row IDs or load timestamps, so jobs that need those cannot use these tables.
    """

    def open_table(name: str) -> DataFrame:
        source_table, column_mapping = SOURCE_NAMES[name]
        schema = TABLE_SCHEMAS[name]
        columns = (
            col(source_col).cast(schema[target_col]).alias(target_col)
            for target_col, source_col in column_mapping.items()
        )
        return read_table(source_table).select(*columns)

    return BankTables(spark, open_table)
