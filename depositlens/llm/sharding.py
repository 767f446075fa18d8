"""Shard a corpus, stratified by source, using proportional interleaving.

Rows are randomly ordered and ranked within each source. A row's rank as a fraction of its source's
size gives its relative position in the training order. Sorting by that fraction spreads each source
evenly, so any contiguous range, and hence every shard, has the corpus's source proportions.

Neither ranking moves a whole source into one partition. Both sort keys are uniformly distributed,
so equal-width slices of their range are balanced. Each slice is numbered independently and offset
by the row count of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    expr,
    floor,
    lit,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from depositlens.llm.staging import stage

# Limits the size of the broadcast table, which has one row per slice of the interleaved order.
MAX_SLICES = 200_000
_SLICES_PER_PARTITION = 8


def assign_shards(
    df: DataFrame,
    shards: int,
    *,
    source: str = "source",
    keys: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """Add each row's zero-based `shard` and its zero-based, consecutive `slot` in that shard.

    Shard sizes differ by at most one row. The order depends on `seed` and `keys`, not on the input
    partitioning. Null sources form their own stratum, and null keys are treated as ordinary values.
    Ties on all keys are broken by row content, and duplicate rows each get a slot. Other columns of
    any type are preserved, except that existing `shard` and `slot` columns are replaced. Text
    length does not affect weighting, and empty input produces empty output.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_slices = min(num_partitions * _SLICES_PER_PARTITION, MAX_SLICES)

    # Build a non-null join key. The prefix distinguishes a null source from an empty string.
    stratum = coalesce(concat(lit("="), col(source).cast("string")), lit(""))
    sort_key = _hash_to_uniform(seed, *keys)
    keyed = df.drop("shard", "slot").select(
        struct("*").alias("row"),
        stratum.alias("stratum"),
        sort_key.alias("draw"),
        _slice_index(sort_key, num_slices).alias("slice"),
    )
    slice_counts = stage(
        _add_start_offsets(keyed.groupBy("stratum", "slice").count(), "stratum"),
        "strata",
    )

    rank_window = Window.partitionBy("stratum", "slice").orderBy("draw", "content")
    ranked = (
        keyed.withColumn("content", xxhash64(col("row").cast("string")))
        .join(slice_counts, ["stratum", "slice"])
        .withColumn("rank", col("start") + row_number().over(rank_window) - 1)
        .select("row", "stratum", _fractional_rank(seed).alias("fraction"))
        .withColumn("slice", _slice_index(col("fraction"), num_slices))
    )

    offsets = _compute_interleaved_offsets(
        slice_counts.repartition(num_partitions, "stratum", "slice"), num_slices, seed
    )
    interleave_window = Window.partitionBy("slice").orderBy("fraction", "stratum")
    sharded = (
        ranked.withColumn("within", row_number().over(interleave_window) - 1)
        .join(broadcast(offsets), "slice")
        .withColumn("position", col("start") + col("within"))
        .withColumn("shard", expr(f"int(position * {shards} div total)"))
        .withColumn(
            "slot", expr(f"position - (shard * total + {shards - 1}) div {shards}")
        )
    )
    return sharded.select("row.*", "shard", "slot")


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the output of `assign_shards` to a new directory as `shard=<n>/part=<m>` Parquet files.

    Each part holds consecutive slots in order, so a shard of any size can be written in parallel
    and read one part at a time.
    """
    parts = sharded.withColumn("part", floor(col("slot") / rows_per_file))
    sorted_parts = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_parts.write.partitionBy("shard", "part").parquet(path)


def _hash_to_uniform(seed: int, *columns: str) -> Column:
    """Hash the seed and columns to a deterministic, uniform value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)


def _slice_index(fraction: Column, num_slices: int) -> Column:
    return floor(fraction * num_slices)


def _fractional_rank(seed: int) -> Column:
    """Return the fractional rank, jittered per source so small sources do not cluster at 1/2."""
    return (col("rank") + _hash_to_uniform(seed, "stratum")) / col("total")


def _add_start_offsets(counts: DataFrame, *keys: str) -> DataFrame:
    """Add each slice's `start` offset and the `total` row count within its `keys` group."""
    window = Window.partitionBy(*keys)
    start = F.sum("count").over(window.orderBy("slice")) - col("count")
    return counts.withColumns({"start": start, "total": F.sum("count").over(window)})


def _compute_interleaved_offsets(
    slice_counts: DataFrame, num_slices: int, seed: int
) -> DataFrame:
    """Compute each slice's start offset in the interleaved order, using only the row counts."""
    ranks = explode(sequence("start", col("start") + col("count") - 1))
    slice_index = _slice_index(_fractional_rank(seed), num_slices).alias("slice")
    return _add_start_offsets(
        slice_counts.withColumn("rank", ranks).groupBy(slice_index).count()
    )
