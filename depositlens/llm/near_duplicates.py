"""Detect near-duplicate documents with fast similarity sketching, LSH banding and exact verification.

The sketch follows Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). For `t`
coordinates and `n` shingles it takes about `n + t log t` steps, compared with `n t` for plain MinHash.
It leaves no coordinate empty, even for a singleton set, and the fraction of coordinates on which two
sets agree satisfies Chernoff bounds around their Jaccard similarity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from depositlens.llm.documents import select_keyed_rows, select_keyed_texts, join_texts
from depositlens.llm.shingles import (
    GOLDEN_GAMMA,
    RaggedHashes,
    hash_words,
    mix64,
    build_shingle_sets,
)
from depositlens.llm.similar_sets import SKETCH_SCHEMA, LshBanding, cluster_sets
from depositlens.llm.workers import Columns, map_batches
from depositlens.operators.joins import skew_safe_join

_ROWS_PER_BAND = 5
_EMPTY_BIN = np.iinfo(np.uint64).max
_VALUE_BITS = 40


def cluster_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per document.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingles are its distinct
    n-grams of `shingle_words` words; a shorter document forms a single shingle. Two documents are
    linked if the Jaccard similarity of their full sets of 64-bit shingle hashes is at least `threshold`.
    LSH banding misses about `miss_rate` of the pairs exactly at the threshold, and far fewer above it.
    `component_id` is the minimum id in the connected component, and `kept` marks rows with that id.

    Null or blank text has no shingles and no links. Rows are not deduplicated: all rows tied for the
    minimum id are `kept`, and a null id is the minimum only if all ids in the component are null. Other
    columns are ignored, texts may be of any length, and empty input returns an empty DataFrame.
    """
    clusters = _cluster_documents(docs, shingle_words, threshold, miss_rate)
    component_ids = clusters.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    is_canonical = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    return skew_safe_join(clusters, component_ids, ["root"]).select(
        "doc_id", "n_shingles", "component_id", is_canonical
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Keep one full row with the minimum id from each cluster, as defined by `cluster_near_duplicates`.

    Rows with the same id and text are deduplicated, even if the text is blank.
    """
    clusters = _cluster_documents(docs, shingle_words, threshold, miss_rate)
    canonical_key = F.min(struct(col("doc_id").isNull(), "doc_id", "document"))[
        "document"
    ]
    canonical_docs = clusters.groupBy("root").agg(canonical_key.alias("document"))
    distinct_docs = select_keyed_rows(docs).dropDuplicates(["document"])
    return distinct_docs.join(canonical_docs, "document").select("row.*")


def compute_similarity_sketches(shingle_sets: RaggedHashes, size: int) -> np.ndarray:
    """Compute a sketch of `size` coordinates for each set, one sketch per row.

    Each round hashes every shingle to a bin and a value, and each bin keeps its minimum. Values
    increase with each round, so a sketch is final once a round ends with no empty bins. The first
    `size` rounds assign bins randomly, and each later round is guaranteed to fill one specific bin.
    """
    sketches = np.full((len(shingle_sets.sizes), size), _EMPTY_BIN)
    pending_rows = np.flatnonzero(shingle_sets.sizes)
    pending_sets = shingle_sets.of_texts(shingle_sets.sizes > 0)
    for round_, seed in enumerate(
        mix64(np.arange(1, 2 * size + 1, dtype=np.uint64) * GOLDEN_GAMMA)
    ):
        if not len(pending_rows):
            break
        hashes = mix64(pending_sets.values ^ seed)
        if round_ < size:
            bins = ((hashes >> _VALUE_BITS) * size >> (64 - _VALUE_BITS)).view(np.int64)
        else:
            bins = round_ - size
        values = hashes & ((1 << _VALUE_BITS) - 1) | (round_ << _VALUE_BITS)
        flat_indices = np.repeat(pending_rows * size, pending_sets.sizes) + bins
        np.minimum.at(sketches.reshape(-1), flat_indices, values)
        has_empty_bin = sketches[pending_rows].max(axis=1) == _EMPTY_BIN
        pending_rows = pending_rows[has_empty_bin]
        pending_sets = pending_sets.of_texts(has_empty_bin)
    return sketches


def _cluster_documents(
    docs: DataFrame, shingle_words: int, threshold: float, miss_rate: float
) -> DataFrame:
    """Return `document`, `doc_id`, `n_shingles` and the cluster `root` for each row."""
    banding = LshBanding.tuned(threshold, _ROWS_PER_BAND, miss_rate)

    def shingle_batch(batch: pa.RecordBatch) -> RaggedHashes:
        return build_shingle_sets(hash_words(batch["text"]), shingle_words)

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = shingle_batch(batch)
        columns = banding.columns(
            shingle_sets, compute_similarity_sketches(shingle_sets, banding.size)
        )
        return {"document": batch["document"], "doc_id": batch["doc_id"], **columns}

    def fetch_shingles(candidates: DataFrame) -> DataFrame:
        return map_batches(
            join_texts(candidates.select("document", "node"), docs),
            lambda batch: {
                "node": batch["node"],
                "payload": shingle_batch(batch).column(),
            },
            "node long, payload array<long>",
        )

    schema = f"document long, doc_id long, {SKETCH_SCHEMA}"
    return cluster_sets(
        map_batches(select_keyed_texts(docs), sketch_batch, schema),
        fetch_shingles,
        threshold,
    )
