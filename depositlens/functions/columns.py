"""Small helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, when

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column, returning existing Columns unchanged."""
    return col(value) if isinstance(value, str) else value


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in `select` or `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def first_true_index(conditions: Sequence[Column], start: int = 1) -> Column:
    """Return the `start`-based index of the first true condition, or one past the last if none."""
    case_expr = when(conditions[0], start)
    for index, condition in enumerate(conditions[1:], start + 1):
        case_expr = case_expr.when(condition, index)
    return case_expr.otherwise(start + len(conditions))
