"""SQL-style updates as DataFrame transformations. Rows are never added or removed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, when

from depositlens.operators.joins import skew_safe_join
from depositlens.operators.matching import with_matching_names


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply `assignments` to rows that satisfy `condition`. Expressions use pre-update values."""
    return df.withColumns(
        {
            name: when(condition, new_value).otherwise(col(name))
            for name, new_value in assignments.items()
        }
    )


def update_from_aggregates(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    condition: Column,
    default: object = 0,
) -> DataFrame:
    """Update the rows that satisfy `condition` with aggregates of `source_df`, joined on `keys`.

    A row that satisfies `condition` but has no matching source rows gets `default`.
    """
    updates_df = source_df.groupBy(*keys).agg(
        *(expr.alias(f"_new_{name}") for name, expr in aggregates.items())
    )
    assignments = {name: coalesce(f"_new_{name}", lit(default)) for name in aggregates}
    return update_where(
        skew_safe_join(target_df, updates_df, keys), condition, assignments
    ).select(*target_df.columns)


def update_from_name_match(
    target_df: DataFrame,
    source_df: DataFrame,
    text_col: str,
    name_col: str,
    aggregates: Mapping[str, Column],
    condition: Column,
    default: object = 0,
) -> DataFrame:
    """Like `update_from_aggregates`, but match source rows whose `name_col` occurs in `text_col`.

    If several names match, the longest is used, with ties broken alphabetically. Only rows that
    satisfy `condition` are searched.
    """
    search_df = target_df.withColumn("_text", when(condition, col(text_col)))
    matched_df = with_matching_names(search_df, "_text", source_df.select(name_col))
    keyed_df = matched_df.withColumn("_name", get("matching_names", 0))
    source_df = source_df.withColumn("_name", col(name_col))
    return update_from_aggregates(
        keyed_df, source_df, ["_name"], aggregates, condition, default
    ).select(*target_df.columns)
