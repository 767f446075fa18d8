"""Exact, skew-resistant window functions.

A standard window sends all rows of a key to one task. Here, large keys are range-partitioned into
consecutive slices by sort order. Each slice is windowed independently, and the single carry-over
value it needs from preceding slices (their sum, or their last row) is added by a broadcast join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    floor,
    greatest,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    rand,
    sort_array,
    struct,
    try_element_at,
    when,
)

from depositlens.functions.columns import ColumnLike, as_column
from depositlens.functions.money import or_zero
from depositlens.operators.joins import skew_safe_join
from depositlens.sources.scratch import materialize

# Slice boundaries and carry-over values are broadcast; each has at most two rows per slice.
MAX_SLICES = 50_000
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 20
_OVERSAMPLING_FACTOR = 500
# The low bits of `monotonically_increasing_id`, which hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1


class SlicedWindow:
    """A window partitioned by `keys` (which may be empty) and ordered by `order_by`, nulls first.

    The constructor chooses slice boundaries by sampling `like`, a DataFrame with a distribution
    similar to the input's. The sample affects only load balancing, never the results. Rows that tie
    on `order_by` stay in one slice, so the ordering should be unique. The input is then read and
    shuffled once, and the carry-over values reuse that shuffle. When per-slice overhead is high,
    use `min_rows` to set an approximate minimum slice size.
    """

    def __init__(
        self,
        like: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        min_rows: int = 0,
    ):
        self.keys, self.order = list(keys), list(order_by)
        num_partitions = int(like.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._max_cuts = min(num_partitions * _SLICES_PER_PARTITION, MAX_SLICES) - 1
        self._cuts = materialize(self._choose_cuts(like, min_rows), "window-cuts")

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add `_slice` and repartition by key and slice, so chained functions share one shuffle."""
        if "_slice" in df.columns:
            return df
        return self.with_slice(df).repartition(*self.keys, "_slice")

    def with_slice(self, df: DataFrame, *position_cols: ColumnLike) -> DataFrame:
        """Add `_slice` without a shuffle, using `position_cols` if given, else the sort columns."""
        return self._with_slice(self._with_cuts(df), position_cols or self.order)

    def cuts(self) -> DataFrame:
        """Return the exclusive upper bound, `_cut`, of each `_slice` except a key's last."""
        return self._cuts.select(
            *self.keys, posexplode("_cuts").alias("_slice", "_cut")
        )

    def running_sum(
        self,
        df: DataFrame,
        value: ColumnLike,
        output_col: str,
        *,
        descending: bool = False,
    ) -> DataFrame:
        """Add the running sum of `value`, including the current row and treating nulls as 0."""
        value = or_zero(value)
        sliced_df, window = self._with_carry(
            df,
            F.sum(value),
            lambda slice_sum, summary_window: F.sum(slice_sum).over(summary_window)
            - slice_sum,
            descending,
        )
        local_sum = F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return sliced_df.select(
            *df.columns, (or_zero("_carry") + local_sum).alias(output_col)
        )

    def row_number(
        self, df: DataFrame, output_col: str, *, descending: bool = False
    ) -> DataFrame:
        """Add a 1-based row number as a bigint. Nulls sort last in descending order."""
        return self.running_sum(df, lit(1), output_col, descending=descending)

    def lag(self, df: DataFrame, value: ColumnLike, output_col: str) -> DataFrame:
        """Add the previous row's `value`; null on a key's first row."""
        return self._neighbour(df, value, output_col, descending=False)

    def lead(self, df: DataFrame, value: ColumnLike, output_col: str) -> DataFrame:
        """Add the next row's `value`; null on a key's last row."""
        return self._neighbour(df, value, output_col, descending=True)

    def _neighbour(
        self, df: DataFrame, value: ColumnLike, output_col: str, *, descending: bool
    ) -> DataFrame:
        # Wrap in a struct to distinguish a null value from having no adjacent row in the slice.
        wrapped_value = struct(as_column(value).alias("value"))
        last_in_slice = (min_by if descending else max_by)(
            wrapped_value, struct(*self.order)
        )
        sliced_df, window = self._with_carry(
            df,
            last_in_slice,
            lambda last_value, summary_window: F.lag(last_value).over(summary_window),
            descending,
        )
        adjacent_row = coalesce(F.lag(wrapped_value).over(window), "_carry")
        return sliced_df.select(*df.columns, adjacent_row["value"].alias(output_col))

    def _choose_cuts(self, like: DataFrame, min_rows: int) -> DataFrame:
        """Return one row per key that spans multiple slices, with sorted boundaries in `_cuts`."""
        positions_df = like.select(*self.keys, struct(*self.order).alias("position"))
        sample_size = (self._max_cuts + 1) * _SAMPLES_PER_SLICE
        sample_df = _weighted_sample(
            positions_df, sample_size, (self._max_cuts + 1) * min_rows
        )
        cumulative_weight = F.sum("weight").over(
            Window.partitionBy(*self.keys).orderBy("position")
        )
        return (
            sample_df.withColumn(
                "slice_no", floor(cumulative_weight / _SAMPLES_PER_SLICE)
            )
            .where(col("slice_no").between(1, self._max_cuts))
            .groupBy(*self.keys, "slice_no")
            .agg(F.min("position").alias("start"))
            .groupBy(*self.keys)
            .agg(sort_array(collect_set("start")).alias("_cuts"))
        )

    def _with_cuts(self, df: DataFrame) -> DataFrame:
        """Add `_cuts`, the slice boundaries for each row's key."""
        if not self.keys:
            return df.withColumn("_cuts", self._cuts.scalar())
        return skew_safe_join(df, broadcast(self._cuts), self.keys, match_nulls=True)

    def _of_cut_keys(self, df: DataFrame) -> DataFrame:
        """Filter to the keys that have slice boundaries.

        Uses an inner join because the optimizer would push a semi-join below the shared shuffle.
        """
        if not self.keys:
            return df
        split_keys_df = broadcast(self._cuts.select(*self.keys))
        return skew_safe_join(df, split_keys_df, self.keys, "inner", match_nulls=True)

    def _with_slice(
        self, df: DataFrame, position_cols: Sequence[ColumnLike]
    ) -> DataFrame:
        """Replace `_cuts` with `_slice`, the number of boundaries at or before the row."""
        position = struct(*position_cols).cast(
            self._cuts.schema["_cuts"].dataType.elementType
        )
        df = df.withColumns({"_slice": lit(0), "_position": position})
        # Binary search, unrolled so that it stays within Spark's code generation.
        slice_index = col("_slice")
        for bit in reversed(range(self._max_cuts.bit_length())):
            candidate_index = slice_index + (1 << bit)
            reaches_boundary = try_element_at("_cuts", candidate_index) <= col(
                "_position"
            )
            df = df.withColumn(
                "_slice", when(reaches_boundary, candidate_index).otherwise(slice_index)
            )
        # The optimizer traces join keys back through projections, and would inline these steps into
        # an exponentially large expression. A generator, even a single-row one, acts as a barrier.
        return df.withColumn("_slice", explode(array(slice_index))).drop(
            "_cuts", "_position"
        )

    def _with_carry(
        self,
        df: DataFrame,
        summary_expr: Column,
        carry_fn: Callable[[Column, WindowSpec], Column],
        descending: bool,
    ) -> tuple[DataFrame, WindowSpec]:
        """Return `df` with the `_carry` from preceding slices, and the per-slice window spec.

        `summary_expr` aggregates one slice, and `carry_fn` combines the summaries across a key's
        slices.
        """
        direction = desc if descending else asc
        slice_keys = [*self.keys, "_slice"]
        sliced_df = self.sliced(df)
        # Order slices by their first row. Referencing every column prevents column pruning, so this
        # branch needs the same shuffle as the window and Spark reuses the exchange.
        other_cols = [
            name for name in sliced_df.columns if name not in (*slice_keys, *self.order)
        ]
        first_row = F.min(struct(*self.order, *other_cols)).alias("first_row")
        grouped_by_slice = self._of_cut_keys(sliced_df).groupBy(*slice_keys)
        summaries_df = grouped_by_slice.agg(summary_expr.alias("summary"), first_row)
        summary_window = Window.partitionBy(*self.keys).orderBy(direction("first_row"))
        carry_df = summaries_df.select(
            *slice_keys, carry_fn(col("summary"), summary_window).alias("_carry")
        )
        return (
            skew_safe_join(
                sliced_df, broadcast(carry_df), slice_keys, match_nulls=True
            ),
            Window.partitionBy(*slice_keys).orderBy(*map(direction, self.order)),
        )


def _weighted_sample(df: DataFrame, sample_size: int, min_population: int) -> DataFrame:
    """Sample up to about `sample_size` rows in one pass, with `weight`s summing to about that size.

    A fixed sampling rate would require counting the rows first. Instead, later rows in a partition
    are sampled with decreasing probability and weighted by its inverse. The total weight estimates
    the row count, which is then used to downsample. Inputs with fewer than `min_population` rows
    yield a proportionally smaller sample.
    """
    weight = col("weight")
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    weighted_df = df.withColumn(
        "weight", greatest(row_index / _OVERSAMPLING_FACTOR, lit(1.0))
    )
    observation = Observation()
    oversampled_df = weighted_df.where(rand(seed=0) * weight < 1).observe(
        observation, F.sum(weight).alias("rows")
    )
    materialized_df = materialize(oversampled_df, "window-sample")
    scaled_df = materialized_df.withColumn(
        "weight",
        weight * sample_size / max(observation.get["rows"] or 1, min_population),
    )
    downsampled_df = scaled_df.where(rand(seed=1 << 40) < weight)
    return downsampled_df.withColumn("weight", greatest(weight, lit(1.0)))
