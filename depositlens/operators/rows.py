"""Helpers for creating, unioning and numbering rows."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import array, asc_nulls_last, inline, row_number, struct

from depositlens.functions.columns import named


def create_literal_df(
    spark: SparkSession, columns: Sequence[str], rows: Sequence[Sequence]
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as a lookup table of labels."""
    row_params = [
        {f"cell_{i}_{j}": value for j, value in enumerate(row)}
        for i, row in enumerate(rows)
    ]
    placeholders = ", ".join("(:" + ", :".join(row) + ")" for row in row_params)
    return spark.sql(f"VALUES {placeholders}", args=dict(ChainMap(*row_params))).toDF(
        *columns
    )


def append(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def collect_distinct_values(df: DataFrame, column: str) -> set:
    """Collect the distinct values of a low-cardinality column, e.g. months, partitions or files."""
    return {value for (value,) in df.select(column).distinct().collect()}


def explode_variants(*variants: Mapping[str, Column]) -> Column:
    """Return a generator for `select` that expands each row into one row per column mapping."""
    return inline(array(*(struct(*named(variant)) for variant in variants)))


def with_line_numbers(report_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a 1-based `line_no` in ascending order with nulls last.

    This moves all rows to a single partition, so it is intended for report output only. Use
    `SlicedWindow` to number large datasets.
    """
    window = Window.orderBy(*map(asc_nulls_last, order_by))
    return report_df.withColumn("line_no", row_number().over(window))
