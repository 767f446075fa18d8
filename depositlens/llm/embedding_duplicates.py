"""Near-duplicate detection for embeddings, using E8 lattice LSH and exact cosine similarity.

Only ids and bucket keys are shuffled for all rows; vectors are shuffled only for rows with a bucket
collision. Links are then counted within each connected component. Members within half the threshold
angle of the centroid form its core. By the triangle inequality they are all linked to each other,
so their links are counted without pairwise comparison. The cost of a tight cluster of duplicates is
therefore linear in its size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zip_with,
)

from depositlens.llm.lattice import LatticeHash
from depositlens.llm.linking import find_connected_components
from depositlens.llm.staging import stage
from depositlens.llm.tiles import member_weight, compare_in_tiles
from depositlens.llm.workers import (
    Columns,
    to_list_array,
    from_list_array,
    map_partitions,
)
from depositlens.operators.joins import skew_safe_join

# Keep batches small, because hashing evaluates hundreds of cell boundaries per vector.
_HASHING_BATCH_BYTES = 1 << 19
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class CosineSimilarity:
    """Links vectors of the same dimension whose cosine similarity is at least `threshold`."""

    threshold: float

    def is_link(self, left: Column, right: Column) -> Column:
        """Return a boolean column indicating whether the two vectors are linked."""
        norms = sqrt(_dot_product(left, left)) * sqrt(_dot_product(right, right))
        return coalesce(
            try_divide(_dot_product(left, right), norms) >= self.threshold, lit(False)
        )

    def link_matrix(self, payloads: pa.ListArray) -> np.ndarray:
        """Return the boolean adjacency matrix for all pairs of vectors."""
        links = np.zeros((len(payloads), len(payloads)), bool)
        for row_indices, vectors in _group_by_dimension(payloads):
            norms = np.linalg.norm(vectors, axis=1)
            cosines = vectors @ vectors.T / np.outer(norms, norms)
            links[np.ix_(row_indices, row_indices)] = cosines >= self.threshold
        return links


def cluster_duplicate_embeddings(
    embeddings: DataFrame,
    *,
    threshold: float = 0.9,
    recall: float = 0.995,
    sample_size: int = 2000,
) -> DataFrame:
    """Cluster (`vec_id`, `embedding`) rows, returning `vec_id`, `n_links`, `component_id`, `kept`.

    Vectors are linked if their double-precision cosine similarity is at least `threshold`. LSH
    finds a pair exactly at the threshold with probability `recall` regardless of table size, and
    closer pairs with higher probability. `component_id` is the minimum id in the connected
    component, and `kept` marks rows with that id. `n_links` counts all direct links within the
    component, including those LSH missed. The lattice cell size is tuned on at most `sample_size`
    vectors before all vectors are hashed.

    Null, empty and zero vectors are never linked, nor are vectors with null or non-finite elements
    or pairs with different dimensions. Each row is a separate node: duplicate rows are linked, all
    rows tied for the minimum id are `kept`, and a null id is the minimum only if every id in the
    component is null. Other columns are ignored, and empty input yields empty output.
    """
    squared_norm = _dot_product(col("embedding"), col("embedding"))
    valid_embedding = when(
        (squared_norm > 0) & (squared_norm < math.inf), col("embedding")
    )
    rows = embeddings.select(
        col("vec_id").cast("long"),
        monotonically_increasing_id().alias("node"),
        valid_embedding.alias("payload"),
    )
    rows = stage(rows, "vectors")
    vectors = rows.select("node", "payload").dropna()

    row_count = rows.count()
    hasher = LatticeHash.tuned(
        threshold,
        row_count,
        recall,
        _sample_unit_vectors(vectors, row_count, sample_size),
    )
    roots = find_connected_components(
        _assign_lsh_buckets(vectors, hasher),
        lambda nodes: vectors.join(nodes, "node", "left_semi"),
        CosineSimilarity(threshold),
    )
    members = roots.unionByName(
        roots.select(col("root").alias("node"), "root").distinct()
    )
    members = stage(rows.join(members, "node"), "linked-vectors")
    min_ids = members.groupBy("root").agg(F.min("vec_id").alias("least"))
    linked = skew_safe_join(members.select("node", "root"), min_ids, ["root"])
    linked = linked.join(_count_links(members, threshold), "node")

    component_id = coalesce("least", "vec_id")
    return rows.join(linked, "node", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _sample_unit_vectors(
    vectors: DataFrame, row_count: int, sample_size: int
) -> list[np.ndarray]:
    """Sample up to `sample_size` vectors, returning one L2-normalized matrix per dimension.

    `row_count` is the approximate number of input vectors and determines the sampling fraction.
    """
    sample = (
        vectors.select("payload")
        .sample(min(sample_size / max(row_count, 1), 1.0), seed=0)
        .limit(sample_size)
    )
    return [
        _l2_normalize(matrix)
        for _, matrix in _group_by_dimension(
            sample.toArrow()["payload"].combine_chunks()
        )
    ]


def _assign_lsh_buckets(vectors: DataFrame, hasher: LatticeHash) -> DataFrame:
    """Hash each vector and return one row per (`node`, `bucket`) pair."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_indices, matrix in _group_by_dimension(batch["payload"]):
                cells = hasher.cells(_l2_normalize(matrix))
                offsets = np.arange(len(row_indices) + 1) * cells.shape[1]
                yield {
                    "node": batch["node"].take(row_indices),
                    "cells": to_list_array(cells.ravel(), offsets),
                }

    cells = map_partitions(
        vectors, hash_partition, "node long, cells array<long>", _HASHING_BATCH_BYTES
    )
    return stage(cells, "cells").select("node", explode("cells").alias("bucket"))


def _count_links(members: DataFrame, threshold: float) -> DataFrame:
    """Compute `n_links` per `node` from (`node`, `root`, `payload`) component members."""
    core_similarity = CosineSimilarity(
        math.cos(math.acos(threshold) / 2) + _ROUNDING_MARGIN
    )
    flagged_members = skew_safe_join(
        members, _compute_centroids(members), ["root"]
    ).select(
        col("root").alias("group"),
        "node",
        core_similarity.is_link(col("payload"), col("centre")).alias("settled"),
        member_weight(col("payload")).alias("share"),
    )
    flagged_members = stage(flagged_members, "cores")
    core_members = flagged_members.where("settled")
    core_degrees = core_members.groupBy("group").agg((count("*") - 1).alias("n_links"))
    core_counts = skew_safe_join(core_members, core_degrees, ["group"]).select(
        "node", "n_links"
    )
    non_core_counts = compare_in_tiles(
        flagged_members,
        members.select("node", "payload"),
        CosineSimilarity(threshold).link_matrix,
        lambda nodes, links: {"node": nodes, "n_links": links.sum(axis=1)},
        "node long, n_links long",
    )
    counts = core_counts.unionByName(non_core_counts)
    return counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))


def _compute_centroids(members: DataFrame) -> DataFrame:
    """Compute each component's `centre` as the mean of its L2-normalized vectors."""
    with_norms = members.withColumn(
        "norm", sqrt(_dot_product(col("payload"), col("payload")))
    )
    coordinates = with_norms.select(
        "root", "norm", posexplode("payload").alias("axis", "part")
    )
    means = coordinates.groupBy("root", "axis").agg(
        avg(col("part") / col("norm")).alias("mean")
    )
    centroid = sort_array(collect_list(struct("axis", "mean")))["mean"]
    return means.groupBy("root").agg(centroid.alias("centre"))


def _dot_product(left: Column, right: Column) -> Column:
    """Return the dot product, or null if any element is null or the dimensions differ."""
    products = zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and a float64 matrix of the vectors for each distinct dimension."""
    values, offsets = from_list_array(vectors)
    dimensions = np.diff(offsets)
    for dimension in np.unique(dimensions):
        row_indices = np.flatnonzero(dimensions == dimension)
        yield row_indices, values[
            offsets[row_indices, None] + np.arange(dimension)
        ].astype(np.float64)
