"""Joins that stay balanced when the join keys are skewed.

None of them forces a broadcast of an input. Spark broadcasts a side if its measured size is small
enough and otherwise shuffles both.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from depositlens.functions.columns import named
from depositlens.functions.money import or_zero
from depositlens.operators.rows import append

_DETAIL_ROWS_PER_SALT = 32

# Cap the number of salted keys, because they are broadcast.
_MAX_SALTED_KEYS = 1000


def skew_safe_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join `rows`, which may have hot keys, to a `lookup` table with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both join inputs come directly
    from a shuffle and nothing downstream relies on the join's partitioning. A table just aggregated
    by the same keys would reuse its partitioning and disable that optimization. Null-safe equality
    partitions on expressions other than the bare keys, which gives the join its own shuffles. Null
    keys still never match unless `match_nulls` is set.
    """
    aliases = {key: f"_found_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(aliases[key])) for key in keys]
    if not match_nulls:
        conditions += [col(key).isNotNull() for key in keys]
    return rows.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_aggregates_or_zero(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Aggregate `facts` by `keys` and left join the result to `rows`, filling nulls with zero.

    Use this for a fixed list of report lines that must all appear, or for a correlated sum. Facts
    are aggregated first, so the join never fans out. Unmatched facts are dropped.
    """
    totals = facts.groupBy(*keys).agg(*named(measures))
    return skew_safe_join(rows, totals, keys).withColumns(
        {name: or_zero(name) for name in measures}
    )


def join_many(rows: DataFrame, details: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join, salting the hot keys.

    AQE detects skew from input size, so it misses partitions with small input and large output.
    For the hottest keys, `details` is therefore salted and `rows` is replicated for each salt
    value. All other keys use a single salt value, so the result is always complete.
    """
    max_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts_per_key = least(ceil(col("count") / _DETAIL_ROWS_PER_SALT), lit(max_salts))
    counts = details.groupBy(*keys).count().where(col("count") > _DETAIL_ROWS_PER_SALT)
    hot_keys = counts.orderBy(desc("count"), *keys).limit(_MAX_SALTED_KEYS)
    salt_counts = broadcast(hot_keys.select(*keys, salts_per_key.alias("_lanes")))

    num_salts = coalesce("_lanes", lit(1))
    salt = pmod(xxhash64(*details.columns), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted_details = skew_safe_join(details, salt_counts, keys).withColumn(
        "_lanes", salt
    )
    replicated_rows = skew_safe_join(rows, salt_counts, keys).withColumn(
        "_lanes", all_salts
    )
    return skew_safe_join(
        replicated_rows, salted_details, [*keys, "_lanes"], "inner"
    ).drop("_lanes")


def left_join_many(
    rows: DataFrame, details: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like `join_many`, but as a left join: each unmatched row is kept exactly once.

    Spark cannot split the right side of a left outer join, so those rows come from an anti join.
    """
    unmatched = skew_safe_join(
        rows, details.select(*keys).distinct(), keys, "left_anti"
    )
    return append(join_many(rows, details, keys), unmatched)
