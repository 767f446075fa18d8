"""Mix data sources to target weights with capped water-filling, using only DataFrame operations.

Each source is allocated a share of the mix proportional to its weight, subject to a cap on epochs.
Sources that would exceed the cap are clamped to it, and the remaining budget is redistributed by
weight until no source exceeds it.

A source allocated 1.3 epochs contributes every row once, plus a sample of 0.3 of its size taken in
seeded hash order. The sampling cutoff is found without sorting the whole source: the hash range is
split into slices, cumulative sizes identify the slice containing the cutoff, and only that is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnan,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from depositlens.llm.staging import stage
from depositlens.operators.joins import skew_safe_join
from depositlens.operators.windows import SlicedWindow

_DRAW_BITS = 63
_SLICES_PER_PARTITION = 4


def word_count(text_col: str) -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as 0."""
    n_words = regexp_count(coalesce(text_col, lit("")), lit(r"[^\x20\x09-\x0D]+"))
    return n_words.cast("long")


def assign_cyclic_weights(
    rows: DataFrame, weight_cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign each distinct `source` a `weight` round-robin, in code point order with nulls last."""
    sources = rows.select(
        col(source).alias("source"), isnull(source).alias("is_null")
    ).distinct()
    sources = stage(sources, "sources")
    numbered = SlicedWindow(sources, [], ["is_null", "source"]).row_number(
        sources, "number"
    )
    cycle_index = ((col("number") - 1) % len(weight_cycle)).cast("int")
    return numbered.select(
        "source", get(lit([*map(float, weight_cycle)]), cycle_index).alias("weight")
    )


def mix_sources(
    rows: DataFrame,
    weights: DataFrame,
    *,
    epochs: float = 1.5,
    max_epochs: int = 2,
    size: str = "size",
    source: str = "source",
    keys: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Add each row's repeat count (`repeats`), along with its source's `source_size` and `target`.

    The total budget is `epochs` times the sum of all sizes, allocated by `weights` (`source`,
    `weight`). The mix is smaller if every source reaches `max_epochs`. Rows are never split, so a
    source is within half a row of its target. Sampling for the partial epoch depends on `seed` and
    `keys`, not on partitioning, and increasing a target only adds rows.

    Null is treated as a separate source. Sources without a positive weight or size contribute nothing,
    and duplicate weights are summed. Null and negative sizes count as 0, and a single row may be as
    large as the rest of its source. Rows of a source with equal keys, including nulls, are sampled as
    one unit. Other columns are preserved, except that existing columns with the output names are
    overwritten. Empty input returns an empty DataFrame.
    """
    if not epochs >= 0 or max_epochs < 1:
        raise ValueError("epochs must be at least 0 and max_epochs at least 1")
    hashed_rows = rows.drop("source_size", "target", "repeats").select(
        struct("*").alias("row"),
        col(source).alias("source"),
        greatest(col(size).cast("long"), lit(0)).alias("size"),
        shiftrightunsigned(xxhash64(lit(seed), *keys), 64 - _DRAW_BITS).alias("draw"),
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shift = _DRAW_BITS - (num_partitions * _SLICES_PER_PARTITION).bit_length()
    hashed_rows = hashed_rows.withColumn(
        "slice", shiftleft(shiftright("draw", shift), shift)
    )
    slice_sizes = stage(
        hashed_rows.groupBy("source", "slice").agg(F.sum("size").alias("size")),
        "slices",
    )

    source_sizes = slice_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = water_fill(source_sizes, weights, epochs, max_epochs)
    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remainder = col("target") - full_epochs * col("source_size")
    plan = targets.withColumns({"whole": full_epochs, "rest": remainder})
    plan = skew_safe_join(
        plan,
        _find_sampling_cutoffs(hashed_rows, slice_sizes, plan),
        ["source"],
        match_nulls=True,
    )

    is_sampled = coalesce(col("draw") <= col("last_draw"), lit(False))
    repeats = (col("whole") + is_sampled.cast("int")).cast("int").alias("repeats")
    rows_with_plan = skew_safe_join(
        hashed_rows, stage(plan, "mix"), ["source"], match_nulls=True
    )
    return rows_with_plan.select("row.*", "source_size", "target", repeats)


def water_fill(
    source_sizes: DataFrame, weights: DataFrame, epochs: float, max_epochs: int
) -> DataFrame:
    """Add a `target` to each (`source`, `source_size`) row. Each iteration collects only three scalars."""
    valid_weights = weights.where((col("weight") > 0) & ~isnan("weight"))
    source_weights = valid_weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = skew_safe_join(
        source_sizes, source_weights, ["source"], match_nulls=True
    ).fillna({"weight": 0.0})
    sources = stage(sources, "weights")
    weight = col("weight")
    cap = col("source_size").cast("double") * max_epochs

    (budget,) = sources.agg(
        coalesce(F.sum("source_size"), lit(0)) * float(epochs)
    ).first()
    allocation, prev_n_clamped = lit(0.0), -1
    while True:
        is_clamped = allocation >= cap
        sum_exprs = F.sum(when(is_clamped, cap)), F.sum(when(~is_clamped, weight))
        n_clamped, clamped_size, unclamped_weight = sources.agg(
            count_if(is_clamped), *sum_exprs
        ).first()
        if n_clamped <= prev_n_clamped or not unclamped_weight:
            return sources.select(
                "source", "source_size", least(allocation, cap).alias("target")
            )
        allocation = weight * (budget - (clamped_size or 0)) / unclamped_weight
        prev_n_clamped = n_clamped


def explode_epochs(mixed: DataFrame) -> DataFrame:
    """Explode the output of `mix_sources` into one row per repeat, numbered by a 1-based `epoch`."""
    epochs = when(col("repeats") > 0, sequence(lit(1), "repeats"))
    return mixed.withColumn("epoch", explode(epochs))


def _find_sampling_cutoffs(
    hashed_rows: DataFrame, slice_sizes: DataFrame, plan: DataFrame
) -> DataFrame:
    """Return the inclusive hash cutoff (`last_draw`) for each source with a partial epoch (`rest`)."""
    size, remainder = col("size"), col("rest")

    def sum_preceding_sizes(order_col: str) -> Column:
        return F.sum(size).over(Window.partitionBy("source").orderBy(order_col)) - size

    remainders = plan.where(remainder > 0).select("source", "rest")
    cutoff_slices = skew_safe_join(
        slice_sizes, remainders, ["source"], "inner", match_nulls=True
    )
    cutoff_slices = cutoff_slices.withColumn(
        "rest", remainder - sum_preceding_sizes("slice")
    ).where((remainder >= 0) & (remainder < size))
    cutoff_slices = stage(cutoff_slices.drop("size"), "last-slices")
    return (
        skew_safe_join(
            hashed_rows.drop("row"),
            cutoff_slices,
            ["source", "slice"],
            "inner",
            match_nulls=True,
        )
        .groupBy("source", "slice", "rest", "draw")
        .agg(F.sum(size).alias("size"))
        .withColumn("fits", sum_preceding_sizes("draw") + size / 2 <= remainder)
        .groupBy("source")
        .agg(F.max(expr("if(fits, draw, slice - 1)")).alias("last_draw"))
    )
