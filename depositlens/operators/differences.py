"""Merkle-style diff of two large, nearly identical tables.

Each row is hashed to an address, and rows are bucketed by address prefix. A bucket's digest is its
row count and the sum of a second hash. It is independent of row order and partitioning, and is
partially aggregated before the shuffle. Buckets with matching digests are pruned. The rest are
subdivided while that remains worthwhile, and only the remaining candidate rows are shuffled and
compared by value. The probability of a digest collision between unequal buckets is 1 in 2^64.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    isnull,
    lit,
    pmod,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from depositlens.functions.money import add_totals
from depositlens.operators.rows import append
from depositlens.sources.scratch import materialize

_ADDRESS_BITS = 62


def multiset_diff(
    left: DataFrame,
    right: DataFrame,
    locality: Column | None = None,
    level_bits: int = 16,
) -> DataFrame:
    """Return each distinct row whose `left_count` and `right_count` differ. Nulls compare equal.

    Each tree level has at most 2^`level_bits` buckets, which bounds the broadcast size. Mismatches
    tend to cluster, and `locality` can specify what they cluster by, such as a date, so that they
    fall into fewer buckets. Neither parameter affects the result.
    """
    if left.dtypes != right.dtypes:
        raise ValueError(f"cannot compare {left.dtypes} with {right.dtypes}")
    columns = left.columns
    address = _row_address(columns, locality, level_bits * 2 // 3)
    sides, prefix_bits = [left, right], level_bits
    while True:
        bucket = shiftright(address, _ADDRESS_BITS - prefix_bits)
        sides = [side.withColumn("_bucket", bucket) for side in sides]
        mismatched = materialize(
            _find_mismatched_buckets(*sides, columns), "unequal-buckets"
        )
        bucket_count, row_count = mismatched.agg(count("*"), F.sum("rows")).first()
        if not bucket_count:
            return diff_row_counts(left.limit(0), right.limit(0))
        bucket_ids = broadcast(mismatched.select("_bucket"))
        sides = [
            side.join(bucket_ids, "_bucket", "left_semi").select(*columns)
            for side in sides
        ]
        extra_bits = min(
            level_bits - (bucket_count - 1).bit_length(), _ADDRESS_BITS - prefix_bits
        )
        if extra_bits < 2 or row_count <= 1 << level_bits:
            return diff_row_counts(*sides)
        sides, prefix_bits = [
            materialize(side, "doubtful-rows") for side in sides
        ], prefix_bits + extra_bits


def diff_row_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compute the same result as `multiset_diff` by shuffling every distinct row."""
    is_left = col("_is_left")
    combined = append(
        *(df.withColumn("_is_left", lit(i == 0)) for i, df in enumerate((left, right)))
    )
    counts = count_if(is_left).alias("left_count"), count_if(~is_left).alias(
        "right_count"
    )
    return (
        combined.groupBy(*left.columns).agg(*counts).where("left_count != right_count")
    )


def _row_hash(columns: Sequence[str], salt: str) -> Column:
    """Hash the columns together with their null flags, because Spark's hash skips nulls."""
    return xxhash64(lit(salt), *map(isnull, columns), *columns)


def _row_address(
    columns: Sequence[str], locality: Column | None, locality_bits: int
) -> Column:
    row_hash = shiftrightunsigned(_row_hash(columns, "address"), 64 - _ADDRESS_BITS)
    if locality is None:
        return row_hash
    prefix = pmod(xxhash64(locality), 1 << locality_bits)
    return shiftleft(prefix, _ADDRESS_BITS - locality_bits) + shiftright(
        row_hash, locality_bits
    )


def _find_mismatched_buckets(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each `_bucket` that differs or is missing on one side, with its combined `rows`."""
    checksum = F.sum(_row_hash(columns, "digest").cast("decimal(20)"))
    digest = struct(count("*").alias("rows"), checksum.alias("checksum"))
    left_digests = left.groupBy("_bucket").agg(digest.alias("ours"))
    right_digests = right.groupBy("_bucket").agg(digest.alias("theirs"))
    mismatched = left_digests.join(right_digests, "_bucket", "full").where(
        "NOT ours <=> theirs"
    )
    return mismatched.select(
        "_bucket", add_totals("ours.rows", "theirs.rows").alias("rows")
    )
