"""Pairwise comparison within groups of any size, using tiles of bounded size.

Each group is hash-partitioned into blocks, and each pair of blocks forms a tile that one task
compares as a matrix. Pairs are never materialised as rows: a tile returns at most one row per
member. Members can be marked `settled` when the result among them is already known. They are
compared only with unsettled members, so a huge group of near-duplicates with a few outliers takes
linear time.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from depositlens.llm.workers import Columns, prepare_workers
from depositlens.operators.joins import skew_safe_join

# Target number of members per block. Blocks hold fewer members when their payloads are large.
BLOCK_MEMBERS = 512
_VALUES_PER_MEMBER = 1024


def member_weight(payload: Column) -> Column:
    """Return the block capacity used by a member with this payload, where a typical member is 1."""
    return greatest(ceil(size(payload) / _VALUES_PER_MEMBER), lit(1))


def estimate_tile_loads(members: DataFrame) -> DataFrame:
    """Return each `group`'s `open_blocks` and `load`, the estimated member count over its tiles."""
    unsettled_weight = F.sum(when(~col("settled"), col("share")))
    open_blocks = ceil(unsettled_weight / BLOCK_MEMBERS)
    load = F.sum("share") * open_blocks
    return members.groupBy("group").agg(
        open_blocks.alias("open_blocks"), load.alias("load")
    )


def compare_in_tiles(
    members: DataFrame,
    payloads: DataFrame,
    adjacency_fn: Callable[[pa.ListArray], np.ndarray],
    summarise_fn: Callable[[np.ndarray, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Compare the members of each group tile by tile and summarise the resulting edges.

    `members` has columns `group`, `node`, `settled` and `share`; `payloads` maps each `node` to its
    `payload`. `summarise_fn` receives a tile's nodes and their symmetric adjacency matrix. Every
    pair in a group appears in exactly one such matrix, unless both members are settled.
    """
    prepare_workers(members.sparkSession)

    def compare_tile(tile: pa.Table) -> pa.Table:
        nodes, blocks, settled = (
            tile[name].to_numpy() for name in ("node", "block", "settled")
        )
        side_ids = nodes if tile["low"][0] == tile["high"][0] else blocks
        pair_mask = (side_ids[:, None] != side_ids) & ~(settled[:, None] & settled)
        return pa.table(
            summarise_fn(
                nodes, pair_mask & adjacency_fn(tile["payload"].combine_chunks())
            )
        )

    tiles_df = skew_safe_join(_assign_tiles(members), payloads, ["node"], "inner")
    return tiles_df.groupBy("group", "low", "high").applyInArrow(compare_tile, schema)


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Return one row per member and tile.

    Open (unsettled) blocks are numbered first, and a small group forms a single open block.
    """
    settled, weight = col("settled"), col("share")
    block_counts = members.groupBy("group").agg(
        (F.sum(weight) <= BLOCK_MEMBERS).alias("is_small"),
        ceil(F.sum(when(~settled, weight).otherwise(0)) / BLOCK_MEMBERS).alias(
            "open_blocks"
        ),
        ceil(F.sum(when(settled, weight).otherwise(0)) / BLOCK_MEMBERS).alias(
            "settled_blocks"
        ),
    )
    is_small = col("is_small")
    open_blocks = col("open_blocks")
    block = (
        when(is_small, 0)
        .when(settled, open_blocks + pmod(xxhash64("node"), col("settled_blocks")))
        .otherwise(pmod(xxhash64("node"), open_blocks))
    )
    num_partners = open_blocks + when(is_small | settled, 0).otherwise(
        col("settled_blocks")
    )
    return (
        skew_safe_join(members, block_counts.where(open_blocks > 0), ["group"], "inner")
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select("group", "low", "high", "block", "node", "settled")
    )
