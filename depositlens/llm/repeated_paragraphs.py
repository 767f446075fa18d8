"""Detect near-duplicate paragraphs across documents using MinHash LSH."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    inline,
    sort_array,
    struct,
)

from depositlens.llm.documents import (
    select_keyed_texts,
    find_shared_values,
    flag_repeats,
    join_texts,
)
from depositlens.llm.shingles import (
    GOLDEN_GAMMA,
    RaggedHashes,
    hash_words,
    joined_hashes,
    mix64,
    build_shingle_sets,
)
from depositlens.llm.similar_sets import SKETCH_SCHEMA, LshBanding, cluster_sets
from depositlens.llm.staging import sparse_lookup, stage
from depositlens.llm.word_ranges import merge_ranges
from depositlens.llm.workers import (
    Columns,
    lengths_to_offsets,
    map_batches,
    map_partitions,
)

# Short bands keep sketches small, and suffice because unrelated paragraphs share few shingles.
_ROWS_PER_BAND = 4
# A short line's sketch is far larger than the line itself, so batches are sketched in chunks.
_LINE_BATCH_SIZE = 1 << 15


def find_repeated_paragraphs(
    docs: DataFrame,
    min_words: int,
    shingle_words: int,
    threshold: float,
    miss_rate: float,
) -> DataFrame:
    """Return the `document` and word range [`start`, `end`) of each paragraph run to remove.

    Lines of any length are clustered into connected components, with an edge wherever the Jaccard
    similarity of their shingles is at least `threshold`. A passage is a sequence of consecutive
    non-blank lines totalling at least `min_words` words, counting each line as the longest in its
    component. It is a duplicate if an earlier document has a passage with the same components in
    the same order. Adjacent duplicates are merged, and returned if their actual word count is at
    least `min_words`.
    """
    banding = LshBanding.tuned(threshold, _ROWS_PER_BAND, miss_rate)

    def sketch_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            lines = pc.split_pattern(batch["text"], "\n")
            words = hash_words(lines.flatten())
            doc_indices = lines.value_parent_indices().to_numpy()
            first_lines = lengths_to_offsets(lines.value_lengths().to_numpy())[
                doc_indices
            ]
            starts = words.bounds[:-1] - words.bounds[first_lines]
            line_indices = np.arange(len(doc_indices))
            has_words = words.sizes > 0
            for chunk in np.unique(line_indices[has_words] // _LINE_BATCH_SIZE):
                in_chunk = has_words & (line_indices // _LINE_BATCH_SIZE == chunk)
                sets = build_shingle_sets(words.of_texts(in_chunk), shingle_words)
                yield {
                    "document": batch["document"].take(doc_indices[in_chunk]),
                    "doc_id": batch["doc_id"].take(doc_indices[in_chunk]),
                    "line": (line_indices - first_lines)[in_chunk],
                    "start": starts[in_chunk],
                    "end": (starts + words.sizes)[in_chunk],
                    **banding.columns(
                        sets, compute_minhash_sketches(sets, banding.size)
                    ),
                }

    def build_payloads(batch: pa.RecordBatch) -> Columns:
        lines = pc.split_pattern(batch["text"], "\n")
        requested = batch["wanted"].flatten()
        first_lines = lengths_to_offsets(lines.value_lengths().to_numpy())[:-1]
        offsets = np.repeat(first_lines, batch["wanted"].value_lengths().to_numpy())
        words = hash_words(
            lines.flatten().take(offsets + requested.field("line").to_numpy())
        )
        sets = build_shingle_sets(words, shingle_words)
        return {"node": requested.field("node"), "payload": sets.column()}

    def fetch_payloads(candidates: DataFrame) -> DataFrame:
        requested = collect_list(struct("line", "node")).alias("wanted")
        texts = join_texts(candidates.groupBy("document").agg(requested), docs)
        return map_batches(texts, build_payloads, "node long, payload array<long>")

    schema = (
        f"document long, doc_id long, line int, start int, end int, {SKETCH_SCHEMA}"
    )
    paragraphs = cluster_sets(
        map_partitions(select_keyed_texts(docs), sketch_lines, schema),
        fetch_payloads,
        threshold,
    )
    duplicates = flag_repeats(
        _find_shared_passages(paragraphs, min_words), "passage"
    ).where("is_repeat")
    # Duplicate rows share a document key, so deduplicate their ranges before collecting them.
    merged = merge_ranges(duplicates.select("document", "start", "end").distinct())
    ranges = merged.select("document", inline("ranges"))
    return ranges.where(col("end") - col("start") >= min_words)


def _find_shared_passages(paragraphs: DataFrame, min_words: int) -> DataFrame:
    """Return the word range and `passage` hash of each minimal passage of cross-document lines."""
    max_words = F.max(col("end") - col("start")).alias("words")
    shared = sparse_lookup(
        paragraphs, find_shared_values(paragraphs, "root", max_words), "root", "inner"
    )
    lines = sort_array(collect_set(struct("start", "end", "root", "words"))).alias(
        "lines"
    )
    passages = map_batches(
        shared.groupBy("document", "doc_id").agg(lines),
        lambda batch: _find_shortest_passages(batch, min_words),
        "document long, doc_id long, start int, end int, passage long",
    )
    return stage(passages, "passages")


def _find_shortest_passages(batch: pa.RecordBatch, min_words: int) -> Columns:
    """Find the shortest passages starting and ending at each line, which cover all longer ones."""
    starts, ends, roots, word_counts = (
        field.to_numpy() for field in batch["lines"].flatten().flatten()
    )
    doc_indices = batch["lines"].value_parent_indices().to_numpy()
    line_indices = np.arange(len(starts))
    run_ids = np.cumsum(
        (starts != np.roll(ends, 1)) | (doc_indices != np.roll(doc_indices, 1))
    )
    cum_words = np.cumsum(word_counts, dtype=np.int64)
    first = np.append(
        line_indices,
        np.searchsorted(cum_words - word_counts, cum_words - min_words, "right") - 1,
    )
    last = np.append(
        np.searchsorted(cum_words, cum_words - word_counts + min_words), line_indices
    )
    bounds = np.stack([first, last])[:, (first >= 0) & (last < len(line_indices))]
    first, last = np.unique(bounds[:, run_ids[bounds[0]] == run_ids[bounds[1]]], axis=1)

    roots = roots.view(np.uint64)
    hashes = np.ones(len(first), np.uint64)
    for step in range((last - first).max(initial=0) + 1):
        active = np.flatnonzero(first + step <= last)
        hashes[active] = joined_hashes(hashes[active], roots[first[active] + step])
    ids = {
        name: batch[name].take(doc_indices[first]) for name in ("document", "doc_id")
    }
    return ids | {
        "start": starts[first],
        "end": ends[last],
        "passage": hashes.view(np.int64),
    }


def compute_minhash_sketches(sets: RaggedHashes, num_perm: int) -> np.ndarray:
    """Return each set's minimum hash under `num_perm` permutations. Sets must be non-empty.

    The shingles are already hashed, so multiplying by an odd number is an adequate permutation.
    """
    multipliers = mix64(np.arange(1, num_perm + 1, dtype=np.uint64) * GOLDEN_GAMMA) | 1
    min_hashes = [
        np.minimum.reduceat(sets.values * multiplier, sets.bounds[:-1])
        for multiplier in multipliers
    ]
    return np.stack(min_hashes, axis=1)
