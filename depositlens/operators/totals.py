"""Subtotals, shares and ratios."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, grouping, lit, row_number, when

from depositlens.functions.columns import ColumnLike, named
from depositlens.functions.money import percent, sum_money, sum_where
from depositlens.operators.rows import append, create_literal_df


def grand_total(df: DataFrame, amount: ColumnLike) -> Column:
    """Return the sum of `amount` over `df` as a scalar subquery, for use in another DataFrame."""
    return df.select(sum_money(amount)).scalar()


def rollup_with_subtotals(
    df: DataFrame, keys: Sequence[str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Sum the amounts by `keys`, with subtotals for each key prefix and a grand total.

    `rollup_level` is the number of keys rolled up, which distinguishes a subtotal from a null key.
    The grand total row is present even if `df` is empty.
    """
    sums = named({name: sum_money(name) for name in amounts})
    details_df = df.select(*keys, *named(amounts)).groupBy(*keys).agg(*sums)
    # A rollup of an empty DataFrame has no grand total row, so add a placeholder row.
    placeholder_df = create_literal_df(df.sparkSession, ["is_data"], [(False,)])
    rollup_level = reduce(add, map(grouping, keys)).cast("int").alias("rollup_level")
    return (
        append(details_df.withColumn("is_data", lit(True)), placeholder_df)
        .rollup(*keys)
        .agg(rollup_level, F.max("is_data").alias("has_data"), *sums)
        .where(col("has_data") | (col("rollup_level") == len(keys)))
        .select("rollup_level", *keys, *amounts)
    )


def window_total(
    amount: ColumnLike, partition_by: Sequence[str] = (), where: Column | None = None
) -> Column:
    """Return the sum of `amount` over the rows in each window partition that satisfy `where`.

    This uses a window function, so it is intended for already aggregated report rows.
    """
    return sum_where(amount, where).over(Window.partitionBy(*partition_by))


def pct_of_window_total(amount: ColumnLike, partition_by: Sequence[str] = ()) -> Column:
    """Return `amount` as a percentage of its window partition's total."""
    return percent(amount, window_total(amount, partition_by))


def pct_of_base_section(
    amount: ColumnLike, section_col: str, base_by_section: Mapping[int, int]
) -> Column:
    """Return `amount` as a percentage of the total of its base section in `base_by_section`."""
    base_totals = (
        when(
            col(section_col) == section,
            window_total(amount, where=col(section_col) == base_section),
        )
        for section, base_section in base_by_section.items()
    )
    return percent(amount, coalesce(*base_totals))


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with a 1-based `rank_no`.

    Spark applies the limit within each task before the shuffle, so a large group costs no more than
    a small one, as long as `n` is within `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("rank_no", rank).where(col("rank_no") <= n)
