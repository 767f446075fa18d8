"""Connected components of verified links, built from hash buckets without enumerating all pairs.

1. The minimum node in each bucket is its pivot, and every other member is verified against it.
   This connects a duplicate group of any size with one comparison per (member, pivot) pair.
2. If a pivot's members still span multiple components, two of them may match each other even though
   neither matches the pivot. These groups are compared in tiles, with the largest component marked
   as settled (already connected).
3. A large group of dissimilar nodes, such as documents sharing a template, would make the tiled
   comparison quadratic. If an exact way to assign finer buckets is available, such skewed groups
   are rebucketed first.

Any two nodes that share a bucket therefore end up in the same component or are verified not to
match. Bucket sizes are not capped.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    pmod,
    struct,
)

from depositlens.llm.staging import broadcast_if_small, sparse_lookup, stage
from depositlens.llm.tiles import member_weight, compare_in_tiles, estimate_tile_loads
from depositlens.llm.workers import Columns
from depositlens.operators.graphs import connected_components
from depositlens.operators.joins import skew_safe_join
from depositlens.operators.rows import append

# Bucket rows are the largest shuffle. Process them in chunks so only one is on disk at a time.
_NUM_PORTIONS = 3


class Similarity(Protocol):
    """An exact similarity predicate for two array payloads."""

    def is_link(self, left: Column, right: Column) -> Column:
        """Evaluate the predicate on two columns."""

    def link_matrix(self, payloads: pa.ListArray) -> np.ndarray:
        """Evaluate the predicate on all pairs in a tile."""


def find_connected_components(
    buckets: DataFrame,
    fetch_payloads: Callable[[DataFrame], DataFrame],
    similarity: Similarity,
    rebucket: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Map each linked `node` to its `root`, the minimum node in its component. Roots get no row.

    `buckets` has one row per (`node`, `bucket`), with non-negative node IDs. `fetch_payloads`
    receives the nodes that share a bucket with another (usually few) and returns one (`node`,
    `payload`) row for each. `rebucket` assigns a subset of those rows to finer buckets and must not
    miss any link among them.
    """
    star_edges = _build_star_edges(buckets, _NUM_PORTIONS)
    nodes = star_edges.select(explode(array("pivot", "node")).alias("node")).distinct()
    payloads = stage(fetch_payloads(nodes), "payloads")

    verified = stage(_verified(star_edges, payloads, similarity), "verified")
    roots = connected_components(verified.where("is_link").select("pivot", "node"))
    groups = _find_multi_component_groups(verified, roots)
    if rebucket:
        groups = _split_skewed_groups(groups, roots, payloads, rebucket)
    missed_links = compare_in_tiles(
        groups,
        payloads,
        similarity.link_matrix,
        _build_spanning_forest,
        "node long, root long",
    )
    missed_links = stage(missed_links, "missed-links")
    return (
        roots
        if missed_links.isEmpty()
        else connected_components(roots.unionByName(missed_links))
    )


def with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the `root` of each row's `node`, defaulting to the node itself if absent from `roots`."""
    joined = sparse_lookup(rows, roots, "node")
    return joined.withColumn("root", coalesce("root", "node"))


def _build_star_edges(buckets: DataFrame, num_chunks: int = 1) -> DataFrame:
    """Pair each `node` with the `pivot` of each of its buckets, excluding self-loops."""
    min_max_cols = F.min("node").alias("pivot"), F.max("node").alias("last")
    chunks = (buckets.where(pmod("bucket", num_chunks) == n) for n in range(num_chunks))
    shared_buckets = (
        chunk.groupBy("bucket").agg(*min_max_cols).where("pivot < last")
        for chunk in chunks
    )
    pivots = append(*(stage(chunk.drop("last"), "pivots") for chunk in shared_buckets))
    edges = sparse_lookup(buckets, pivots, "bucket", "inner").where("node != pivot")
    return stage(edges.select("pivot", "node").distinct(), "stars")


def _verified(
    star_edges: DataFrame, payloads: DataFrame, similarity: Similarity
) -> DataFrame:
    members = payloads.join(broadcast_if_small(star_edges), "node")
    pairs = skew_safe_join(
        members, payloads.toDF("pivot", "pivot_payload"), ["pivot"], "inner"
    )
    is_link = similarity.is_link(col("payload"), col("pivot_payload"))
    weight = member_weight(col("payload"))
    return pairs.select(
        "pivot", "node", is_link.alias("is_link"), weight.alias("share")
    )


def _find_multi_component_groups(verified: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of each pivot group that spans multiple components."""
    members = with_roots(verified.withColumnRenamed("pivot", "group"), roots)
    component_sizes = members.groupBy("group", "root").agg(F.sum("share").alias("size"))
    largest_root = F.max(struct("size", "root"))["root"].alias("largest")
    multi_component = (
        component_sizes.groupBy("group")
        .agg(largest_root, count("*").alias("parts"))
        .where("parts > 1")
    )
    members = sparse_lookup(
        members, stage(multi_component, "largest-parts"), "group", "inner"
    )
    is_settled = (col("root") == col("largest")).alias("settled")
    return stage(members.select("group", "node", "share", is_settled), "divided-groups")


def _split_skewed_groups(
    groups: DataFrame,
    roots: DataFrame,
    payloads: DataFrame,
    rebucket: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Rebucket groups with multiple open blocks if doing so lowers the estimated load."""
    skewed_groups = stage(
        estimate_tile_loads(groups).where("open_blocks > 1"), "crowds"
    )
    if skewed_groups.isEmpty():
        return groups
    nodes = (
        skew_safe_join(groups, skewed_groups, ["group"], "left_semi")
        .select("node", "share")
        .distinct()
    )
    nodes = stage(nodes, "crowded-nodes")
    star_edges = _build_star_edges(
        rebucket(sparse_lookup(payloads, nodes, "node", "inner"))
    )
    members = star_edges.select(
        "pivot", explode(array("pivot", "node")).alias("node")
    ).distinct()
    members = stage(members.join(broadcast_if_small(nodes), "node"), "finer-groups")
    refined_groups = _find_multi_component_groups(members, roots)
    load_before, load_after = (
        loads.agg(F.sum("load")).first()[0]
        for loads in (skewed_groups, estimate_tile_loads(refined_groups))
    )
    if (load_after or 0) >= load_before:
        return groups
    unskewed_groups = skew_safe_join(groups, skewed_groups, ["group"], "left_anti")
    return unskewed_groups.unionByName(
        refined_groups.withColumn("group", bitwise_not("group"))
    )


def _build_spanning_forest(nodes: np.ndarray, links: np.ndarray) -> Columns:
    """Reduce an adjacency matrix to at most one edge per node while preserving connectivity."""
    edges = np.array(np.nonzero(np.triu(links)))
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    has_parent = roots != np.arange(len(nodes))
    return {"node": nodes[has_parent], "root": nodes[roots[has_parent]]}
