"""Rolling sums over a trailing time window, for groups of any size.

Spark recomputes a sliding frame for every row, which is quadratic in a large group. An expanding
frame is linear, so the rolling sum is computed as the difference of two cumulative sums: values
that have entered the window minus values that have expired.

Hot keys are split into overlapping slices. A row belongs to its own slice and is replicated to the
slice in which it expires, if that is different. The window total at the start of each slice is a
single carry-over value, attached with a small join. Each row is therefore copied at most once, and
no task has to hold a whole window, however many slices it covers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    explode,
    expr,
    struct,
    when,
)

from depositlens.functions.dates import epoch_micros, to_micros
from depositlens.functions.money import or_zero
from depositlens.operators.joins import skew_safe_join
from depositlens.operators.windows import SlicedWindow


def with_rolling_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    duration: timedelta,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a per-key rolling sum of each value over (t - `duration`, t], where t is the row's time.

    Null keys form a group, null values count as 0, and rows with a null timestamp are dropped.
    `df` is scanned three times, so it should be materialized.
    """
    if duration <= timedelta(0):
        raise ValueError("the span must be positive")
    events = df.dropna(subset=time_col).withColumns(
        {
            "_at": epoch_micros(time_col),
            **{name: or_zero(value) for name, value in values.items()},
        }
    )
    sliced = _explode_overlapping_slices(events, keys, to_micros(duration))
    slice_keys = [*keys, "_slice"]
    is_original = col("_slice") == col("_enters")
    carry_df = broadcast(_compute_slice_carry(sliced, keys, list(values)))
    window = Window.partitionBy(*slice_keys).orderBy("_at")
    entered_frame = window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    expired_frame = window.rangeBetween(Window.unboundedPreceding, -to_micros(duration))

    def rolling_sum(name: str) -> Column:
        entered = F.sum(when(is_original, col(name))).over(entered_frame)
        return (
            or_zero(col("_carry")[name])
            + entered
            - or_zero(F.sum(name).over(expired_frame))
        )

    with_carry = skew_safe_join(sliced, carry_df, slice_keys, match_nulls=True)
    summed = with_carry.withColumns({name: rolling_sum(name) for name in values}).where(
        is_original
    )
    return summed.select(*events.drop("_at").columns)


def _explode_overlapping_slices(
    events: DataFrame, keys: Sequence[str], duration_micros: int
) -> DataFrame:
    """Emit each row once per distinct `_slice` in which it `_enters` or `_leaves` the window."""
    window = SlicedWindow(events, keys, ["_at"])
    sliced = window.with_slice(events).withColumnRenamed("_slice", "_enters")
    sliced = window.with_slice(sliced, col("_at") + duration_micros).withColumnRenamed(
        "_slice", "_leaves"
    )
    return sliced.withColumn(
        "_slice", explode(array_distinct(array("_enters", "_leaves")))
    )


def _compute_slice_carry(
    sliced: DataFrame, keys: Sequence[str], value_cols: list[str]
) -> DataFrame:
    """Compute each slice's opening totals, `_carry`. Unsplit keys (only slice 0) are omitted."""
    sign = expr("int(_slice = _enters) - int(_slice = _leaves)")
    per_slice = sliced.where("_leaves > 0").groupBy(*keys, "_slice")
    deltas = per_slice.agg(
        *(F.sum(col(name) * sign).alias(name) for name in value_cols)
    )
    window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    carry = struct(
        *(F.sum(name).over(preceding_frame).alias(name) for name in value_cols)
    )
    return deltas.select(*keys, "_slice", carry.alias("_carry"))
