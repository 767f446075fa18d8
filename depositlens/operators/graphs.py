"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is written to the shared checkpoint directory. This truncates the lineage and limits
the cost of a lost executor to part of one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
)

from depositlens.operators.joins import skew_safe_join
from depositlens.operators.rows import append, explode_variants
from depositlens.sources.scratch import materialize

# Broadcast the minimum neighbours of up to this many nodes, to avoid two shuffles of the edges.
MAX_BROADCAST_NODES = 100_000

# The pointer jumps in one iteration share a lookup table, so it is shuffled only once.
_JUMPS_PER_PASS = 3


def connected_components(links: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the smallest node in its component.

    Roots themselves are omitted. This is the alternating large-star and small-star algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It only aggregates minima
    and never collects adjacency lists, so it handles nodes of any degree.
    """
    endpoint_cols = links.columns
    edges = links.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    edges = materialize(edges.where(col("high") != col("low")), "components")
    while True:
        children = materialize(_find_min_neighbours(edges), "children")
        node_count, unconverged_count = children.agg(
            count("*"), count_if("is_unsettled")
        ).first()
        if not unconverged_count:
            return children.select("node", col("least").alias("root"))
        use_broadcast = node_count <= MAX_BROADCAST_NODES
        next_edges = _small_star(
            _large_star(edges, children, use_broadcast), use_broadcast
        )
        edges = materialize(next_edges, "components")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each `node` that has a smaller neighbour, with its minimum neighbour as `least`.

    `is_unsettled` flags nodes that also have other neighbours. A single shuffle therefore both
    checks convergence (the edges form stars) and produces the input for the next iteration.
    """
    both_directions = explode_variants(
        {"node": col("high"), "neighbour": col("low")},
        {"node": col("low"), "neighbour": col("high")},
    )
    min_neighbour = F.min("neighbour")
    measures = min_neighbour.alias("least"), (
        min_neighbour != F.max("neighbour")
    ).alias("is_unsettled")
    return (
        edges.select(both_directions)
        .groupBy("node")
        .agg(*measures)
        .where(col("least") < col("node"))
    )


def _large_star(
    edges: DataFrame, children: DataFrame, use_broadcast: bool
) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = children.select(col("node").alias("low"), "least")
    joined = skew_safe_join(
        edges, broadcast(min_neighbours) if use_broadcast else min_neighbours, ["low"]
    )
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame, use_broadcast: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = skew_safe_join(
        edges, broadcast(min_neighbours) if use_broadcast else min_neighbours, ["high"]
    )
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def find_chain_roots(links: DataFrame) -> DataFrame:
    """Find the root of each node in the acyclic (node, parent) `links` by pointer jumping.

    Returns `node`, `root` and `depth`; roots themselves are omitted. Each iteration multiplies the
    distance covered, and nodes that have reached their root are not written again.
    """
    initial = links.toDF("node", "root").withColumns(
        {"depth": lit(1), "done": lit(False)}
    )
    pending = materialize(initial, "chains")
    resolved = []
    pending_count = pending.count()
    while pending_count:
        known = append(pending, *resolved)
        for _ in range(_JUMPS_PER_PASS):
            pending = _jump_pointers(pending, known)
        updated = materialize(pending, "chains")
        resolved.append(updated.where("done"))
        pending = updated.where(~col("done"))
        previous_count = pending_count
        pending_count = pending.count()
        if pending_count == previous_count:
            raise ValueError("the links form a cycle")
    return append(pending, *resolved).drop("done")


def _jump_pointers(pending: DataFrame, known: DataFrame) -> DataFrame:
    """Advance each node's pointer to its target's target, setting `done` once it reaches a root."""
    next_hop = struct("root", "depth", "done").alias("up")
    targets = known.select(col("node").alias("root"), next_hop)
    return skew_safe_join(pending, targets, ["root"]).select(
        "node",
        coalesce("up.root", "root").alias("root"),
        (col("depth") + coalesce("up.depth", lit(0))).alias("depth"),
        coalesce("up.done", lit(True)).alias("done"),
    )
