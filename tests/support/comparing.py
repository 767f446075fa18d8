"""Helpers for comparing job output with reference SQL or expected rows."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from depositlens.catalog import Job, load_reference_sql
from depositlens.sources.schemas import TABLE_SCHEMAS
from depositlens.sources.tables import table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as plain tuples, preserving their order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def to_multiset(result: DataFrame | pa.Table | list[tuple]) -> Counter:
    """Count the occurrences of each row, for order-insensitive comparison."""
    return Counter(result if isinstance(result, list) else collect_rows(result))


def assert_same_table(result: DataFrame, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, with a tolerance for floating-point columns."""
    actual = result.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]

    float_columns = [
        field.name for field in expected.schema if pa.types.is_floating(field.type)
    ]
    actual_values, expected_values = (
        to_multiset(table.drop_columns(float_columns)) for table in (actual, expected)
    )
    assert (
        list(actual_values - expected_values)[:5],
        list(expected_values - actual_values)[:5],
    ) == ([], [])

    sort_keys = [
        (name, "ascending")
        for name in expected.column_names
        if name not in float_columns
    ]
    for name in float_columns:
        actual_values, expected_values = (
            table.sort_by(sort_keys)[name] for table in (actual, expected)
        )
        assert actual_values.is_null() == expected_values.is_null()
        expected_approx = pytest.approx(
            expected_values.to_numpy(), rel=1e-9, abs=1e-4, nan_ok=True
        )
        assert actual_values.to_numpy() == expected_approx


def assert_matches_sql(result: DataFrame, job: Job, data_dir: str) -> None:
    """Assert that `result` matches the output of the job's reference SQL on `data_dir`."""
    assert_same_table(result, run_sql(load_reference_sql(job), data_dir))
