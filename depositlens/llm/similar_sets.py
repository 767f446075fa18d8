"""Cluster similar shingle sets using LSH banding followed by exact Jaccard verification."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bitwise_not,
    col,
    desc,
    explode,
    monotonically_increasing_id,
    row_number,
    when,
)

from depositlens.llm.linking import find_connected_components, with_roots
from depositlens.llm.shingles import RaggedHashes, joined_hashes, mix64
from depositlens.llm.staging import sparse_lookup, stage, working_tables
from depositlens.llm.workers import Columns, lengths_to_offsets, from_list_array

SKETCH_SCHEMA = "n_shingles long, node long, buckets array<long>"

_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class LshBanding:
    """Splits a sketch into `bands` of `rows` values. Sets that agree on a whole band collide."""

    bands: int
    rows: int
    threshold: float

    @classmethod
    def tuned(
        cls, threshold: float, rows_per_band: int, miss_rate: float
    ) -> LshBanding:
        """Choose the fewest bands whose false negative rate at `threshold` is <= `miss_rate`."""
        if not (0 < threshold <= 1 and 0 < miss_rate < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the miss rate in (0, 1)"
            )
        if threshold == 1:
            return cls(1, rows_per_band, threshold)
        return cls(
            math.ceil(math.log(miss_rate) / math.log1p(-(threshold**rows_per_band))),
            rows_per_band,
            threshold,
        )

    @property
    def size(self) -> int:
        """The length of the sketch."""
        return self.bands * self.rows

    def columns(self, sets: RaggedHashes, sketches: np.ndarray) -> Columns:
        """Build the `SKETCH_SCHEMA` columns, given one row of `sketches` per set.

        Identical sets share a `node`, so sets too small to match a different set need no buckets.
        """
        buckets = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.rows):
            buckets = joined_hashes(buckets, sketches[:, row :: self.rows])
        needs_buckets = JaccardSimilarity(self.threshold).tolerates_change(
            sets.sizes.astype(np.int64)
        )
        set_buckets = RaggedHashes(
            buckets[needs_buckets].ravel(),
            lengths_to_offsets(needs_buckets * self.bands),
        )
        return {
            "n_shingles": sets.sizes,
            "node": sets.fingerprints(),
            "buckets": set_buckets.column(),
        }


class JaccardSimilarity:
    """Matches sets with a Jaccard similarity of at least `threshold`, using integer arithmetic."""

    def __init__(self, threshold: float):
        self._part, self._whole = (
            Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
        )

    def _reaches(self, overlap, size_sum):
        return overlap * self._whole >= (size_sum - overlap) * self._part

    def tolerates_change(self, sizes: np.ndarray) -> np.ndarray:
        """Check if a set of each size matches its nearest possible neighbour (one more element)."""
        return self._reaches(sizes, 2 * sizes + 1)

    def is_link(self, left: Column, right: Column) -> Column:
        """Return the match predicate for two array columns of distinct hashes."""
        overlap = F.size(array_intersect(left, right)).cast("long")
        return self._reaches(overlap, F.size(left).cast("long") + F.size(right))

    def rarest_shingles(self, payloads: DataFrame) -> DataFrame:
        """Return a `bucket` for each of a `node`'s rarest shingles. Matching sets share a bucket.

        This is prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): a set's most frequent
        shingles can be dropped as long as they are too few to produce a match on their own. This
        excludes boilerplate shared by many sets, unless it alone is enough to make them match.
        """
        size = F.size("payload").cast("long").alias("size")
        shingles = payloads.select("node", size, explode("payload").alias("bucket"))
        shared = stage(
            shingles.groupBy("bucket").count().where("count > 1"), "shared-shingles"
        )
        frequency_window = Window.partitionBy("node").orderBy(desc("count"), "bucket")
        rank = row_number().over(frequency_window).cast("long")
        ranked = sparse_lookup(shingles, shared, "bucket", "inner").withColumn(
            "place", rank
        )
        rarest = ranked.where(col("place") * self._whole >= col("size") * self._part)
        return stage(rarest.select("node", "bucket"), "rarest-shingles")

    def link_matrix(self, payloads: pa.ListArray) -> np.ndarray:
        """Compute all pairwise matches by multiplying the incidence matrix by its transpose.

        A shingle that occurs once is in no intersection, and a set with too many of them cannot
        match. Pruning both speeds up buckets whose sets have only a common passage in common.
        """
        sets = RaggedHashes(*from_list_array(payloads))
        sizes = sets.sizes.astype(np.int64)
        set_indices = sets.owners
        order = np.argsort(sets.values)
        values = sets.values[order]
        set_indices = set_indices[order]
        equals_prev = np.concatenate([[False], values[1:] == values[:-1], [False]])
        is_shared = equals_prev[1:] | equals_prev[:-1]
        max_overlap = np.bincount(set_indices[is_shared], minlength=len(sizes))
        is_candidate = self._reaches(max_overlap, sizes + max_overlap)

        mask = is_shared & is_candidate[set_indices]
        rows = (np.cumsum(is_candidate) - 1)[set_indices[mask]]
        values = values[mask]
        overlaps = _count_intersections(
            rows, np.cumsum(values != np.roll(values, 1)), is_candidate.sum()
        )
        adjacency = np.zeros((len(sizes), len(sizes)), bool)
        sizes = sizes[is_candidate]
        adjacency[np.ix_(is_candidate, is_candidate)] = self._reaches(
            overlaps, sizes[:, None] + sizes
        )
        return adjacency


def _count_intersections(
    rows: np.ndarray, columns: np.ndarray, num_rows: int
) -> np.ndarray:
    """Count the columns shared by each pair of rows, given sparse coordinates sorted by column."""
    overlaps = np.zeros((num_rows, num_rows), np.int64)
    block_width = _MAX_MATRIX_CELLS // max(num_rows, 1)
    start = 0
    while start < len(columns):
        end = np.searchsorted(columns, columns[start] + block_width)
        block = np.zeros((num_rows, columns[end - 1] - columns[start] + 1), np.float32)
        block[rows[start:end], columns[start:end] - columns[start]] = 1
        overlaps += (block @ block.T).astype(np.int64)
        start = end
    return overlaps


def cluster_sets(
    sketched: DataFrame,
    fetch_payloads: Callable[[DataFrame], DataFrame],
    threshold: float,
) -> DataFrame:
    """Add a cluster id, `root`, to rows that have the `SKETCH_SCHEMA` columns.

    Identical sets share one representative, and each empty set forms its own cluster. Shingle sets
    are larger than their source texts, so they are not stored. `fetch_payloads` receives the few
    sketched rows that collide, each with its `node`, and returns (`node`, `payload`) with the full
    set.
    """
    unique_node = bitwise_not(monotonically_increasing_id())
    node = when(col("n_shingles") > 0, col("node")).otherwise(unique_node)
    similarity = JaccardSimilarity(threshold)

    def fetch_distinct_payloads(nodes: DataFrame) -> DataFrame:
        candidates = sparse_lookup(
            sketches.drop("buckets"), stage(nodes, "colliding"), "node", "inner"
        )
        return fetch_payloads(candidates.dropDuplicates(["node"]))

    with working_tables(sketched.sparkSession) as stage_result:
        sketches = stage(sketched.withColumn("node", node), "sketches")
        buckets = sketches.select("node", explode("buckets").alias("bucket"))
        roots = find_connected_components(
            buckets, fetch_distinct_payloads, similarity, similarity.rarest_shingles
        )
        return stage_result(
            with_roots(sketches.drop("buckets"), roots).drop("node"), "classes"
        )
