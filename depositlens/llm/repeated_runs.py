"""Find word n-grams that occur verbatim in an earlier document, ignoring paragraph boundaries.

Enumerating every n-gram would produce one row per word. Instead, each n-gram is represented by its
anchor, the minimum hash of the shorter n-grams it contains (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003). Equal n-grams have equal anchors, and adjacent n-grams usually share one. Each
row therefore represents a *segment* of about 18 consecutive n-grams with the same anchor, and the
search narrows in three steps:

1. A segment whose anchor occurs in no other document contains no duplicates.
2. A segment that occurs in full in an earlier document consists entirely of duplicates.
3. The remaining segments that still share an anchor lie at the boundaries of duplicate passages.
   Only their n-grams are enumerated and compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, struct

from depositlens.llm.documents import (
    select_keyed_texts,
    find_shared_values,
    flag_repeats,
    join_texts,
)
from depositlens.llm.shingles import (
    hash_words,
    joined_hashes,
    rolling_reduce,
    hash_ngrams,
    ngram_start_mask,
)
from depositlens.llm.staging import sparse_lookup, stage
from depositlens.llm.workers import Columns, lengths_to_offsets, map_batches
from depositlens.operators.rows import append

_POSITION_SCHEMA = "document long, doc_id long, start int"


def find_repeated_ngrams(docs: DataFrame, n: int) -> DataFrame:
    """Return `document` and word ranges [`start`, `end`) covering all repeated `n`-word n-grams."""
    segments = map_batches(
        select_keyed_texts(docs),
        lambda batch: _extract_segments(batch, n),
        f"{_POSITION_SCHEMA}, run_count int, anchor long, stretch long",
    )
    segments = stage(segments, "stretches")
    candidates = flag_repeats(
        stage(_filter_by_shared_anchors(segments), "suspects"), "stretch"
    )

    boundaries = _filter_by_shared_anchors(candidates.where(~col("is_repeat"))).groupBy(
        "document"
    )
    boundaries = boundaries.agg(
        collect_set(struct("start", "run_count")).alias("edges")
    )
    ngrams = map_batches(
        join_texts(boundaries, docs),
        lambda batch: _extract_ngrams(batch, n),
        f"{_POSITION_SCHEMA}, run long",
    )
    ngrams = flag_repeats(stage(ngrams, "runs"), "run").withColumn("run_count", lit(1))
    end = col("start") + col("run_count") + n - 1
    return (
        append(candidates, ngrams)
        .where("is_repeat")
        .select("document", "start", end.alias("end"))
    )


def _filter_by_shared_anchors(segments: DataFrame) -> DataFrame:
    shared_anchors = find_shared_values(segments, "anchor").select("anchor")
    return sparse_lookup(segments, shared_anchors, "anchor", "inner")


def _extract_segments(batch: pa.RecordBatch, n: int) -> Columns:
    """Split texts into segments. A segment's hash (`stretch`) is the sum of its n-gram hashes."""
    words = hash_words(batch["text"])
    anchor_n = (n + 2) // 3
    short_ngrams = hash_ngrams(words, anchor_n)
    starts = np.flatnonzero(ngram_start_mask(words, n))
    anchors = rolling_reduce(short_ngrams, n - anchor_n + 1, np.minimum)[starts]
    ngrams = rolling_reduce(short_ngrams, n, joined_hashes, covered=anchor_n)[starts]
    doc_indices = words.owners[starts]
    positions = starts - words.bounds[doc_indices]
    segment_starts = np.flatnonzero((anchors != np.roll(anchors, 1)) | (positions == 0))
    return _build_position_columns(
        batch, doc_indices[segment_starts], positions[segment_starts]
    ) | {
        "run_count": np.diff(segment_starts, append=len(ngrams)),
        "anchor": anchors[segment_starts].view(np.int64),
        "stretch": np.add.reduceat(ngrams, segment_starts).view(np.int64),
    }


def _extract_ngrams(batch: pa.RecordBatch, n: int) -> Columns:
    """Return every n-gram in each document's boundary segments (`edges`)."""
    words = hash_words(batch["text"])
    segments = batch["edges"]
    starts, counts = (field.to_numpy() for field in segments.flatten().flatten())
    doc_indices = (
        np.arange(len(segments))
        .repeat(segments.value_lengths().to_numpy())
        .repeat(counts)
    )
    positions = np.arange(counts.sum()) + np.repeat(
        starts - lengths_to_offsets(counts)[:-1], counts
    )
    ngrams = hash_ngrams(words, n)[words.bounds[doc_indices] + positions]
    return _build_position_columns(batch, doc_indices, positions) | {
        "run": ngrams.view(np.int64)
    }


def _build_position_columns(
    batch: pa.RecordBatch, doc_indices: np.ndarray, positions: np.ndarray
) -> dict:
    ids = {name: batch[name].take(doc_indices) for name in ("document", "doc_id")}
    return ids | {"start": positions}
