"""Find all word pairs at edit distance 1 using PartEnum signatures.

Each word is encoded as a binary vector with one dimension per (character, occurrence number). A
substitution flips two bits and an insertion flips one. The dimensions are partitioned into parts,
and each signature omits as many parts as there may be flipped bits, with one signature for every
combination (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006). Words one edit
apart are therefore guaranteed to share a signature, so an equi-join finds them.

Anagrams have identical signatures, so buckets can be skewed. A single edit leaves one half of a word
unchanged, so oversized buckets are recursively split on each half until they are small enough.
Splitting loses no pairs, and no bucket is truncated.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    inline,
    left,
    length,
    levenshtein,
    lit,
    right,
    when,
    xxhash64,
)

from depositlens.llm.shingles import GOLDEN_GAMMA, joined_hashes, mix64
from depositlens.llm.staging import broadcast_if_small, stage
from depositlens.llm.workers import Columns, to_list_array, map_batches
from depositlens.operators.joins import skew_safe_join
from depositlens.operators.rows import append, explode_variants

# Values of `side`: a word's length relative to the words it is compared with in a bucket.
_SHORTER, _EQUAL, _LONGER = -1, 0, 1
_BATCH_BYTES = 1 << 20


def find_single_edit_pairs(
    words: DataFrame, *, parts: int = 4, bucket_words: int = 32
) -> DataFrame:
    """Return distinct (`word`, `other`) pairs that differ by one inserted, deleted or replaced code point.

    `words` has one row per distinct `word` with a number `n`, which is returned as `n` and `other_n`.
    `parts` and `bucket_words` (the size above which a bucket is split) affect only performance.
    """
    if parts < 3 or bucket_words < 2:
        raise ValueError("parts must be at least 3 and bucket_words at least 2")
    entries = _build_bucket_entries(words, parts)
    pair_dfs = []
    while True:
        # Buckets whose words differ in only one position are bounded by the alphabet size, so need no split.
        bucket_sizes = entries.where("open > 1").groupBy("bucket").count()
        oversized = stage(
            bucket_sizes.where(col("count") > bucket_words).select("bucket"), "crowded"
        )
        oversized_lookup = broadcast_if_small(oversized)
        pair_dfs.append(
            stage(
                _verified(
                    skew_safe_join(entries, oversized_lookup, ["bucket"], "left_anti")
                ),
                "near",
            )
        )
        if oversized.isEmpty():
            return append(*pair_dfs).distinct()
        entries = _bisect_entries(
            stage(
                skew_safe_join(entries, oversized_lookup, ["bucket"], "left_semi"),
                "crowds",
            )
        )


def compute_part_digests(words: pa.Array, parts: int) -> np.ndarray:
    """Return a digest per word and part: the sum of the word's dimension hashes in that part."""
    code_points = np.frombuffer(
        "".join(words.to_pylist()).encode("utf-32-le"), np.uint32
    )
    word_indices = np.repeat(np.arange(len(words)), pc.utf8_length(words).to_numpy())
    char_keys = np.sort(word_indices << 32 | code_points)
    occurrences = np.arange(len(char_keys)) - np.searchsorted(char_keys, char_keys)
    dimensions = mix64(
        (occurrences << 32 | char_keys & 0xFFFFFFFF).view(np.uint64) + GOLDEN_GAMMA
    )
    digests = np.zeros((len(words), parts), np.uint64)
    np.add.at(
        digests.reshape(-1),
        word_indices * parts + (dimensions % parts).view(np.int64),
        dimensions,
    )
    return digests


def signatures(digests: np.ndarray, distance: int) -> np.ndarray:
    """Return one signature column for each way to omit `distance` parts.

    Vectors within that Hamming distance match in at least one column.
    """
    omitted_parts = combinations(range(digests.shape[1]), distance)
    partial_sums = np.stack(
        [np.delete(digests, omitted, axis=1).sum(axis=1) for omitted in omitted_parts],
        axis=1,
    )
    return joined_hashes(
        np.arange(partial_sums.shape[1], dtype=np.uint64) << 8 | distance, partial_sums
    )


def _build_bucket_entries(words: DataFrame, parts: int) -> DataFrame:
    """Return one row per word and `bucket`, a hash of a signature and the shorter word's length.

    Words in a bucket share a prefix of length `head` and a suffix of length `tail`. `open` is the
    number of characters between the two in the shorter words.
    """

    def compute_buckets(batch: pa.RecordBatch) -> Columns:
        digests = compute_part_digests(batch["word"], parts)
        lengths = pc.utf8_length(batch["word"]).to_numpy().astype(np.uint64)[:, None]
        one_bit_signatures = signatures(digests, 1)
        keys_by_side = {
            _SHORTER: joined_hashes(lengths, one_bit_signatures),
            _EQUAL: joined_hashes(lengths, signatures(digests, 2)),
            _LONGER: joined_hashes(lengths - 1, one_bit_signatures),
        }
        buckets = np.hstack(list(keys_by_side.values())).view(np.int64)
        sides = np.hstack(
            [np.full(keys.shape, side, np.int8) for side, keys in keys_by_side.items()]
        )
        entries = pa.StructArray.from_arrays(
            [buckets.ravel(), sides.ravel()], ["bucket", "side"]
        )
        offsets = np.arange(len(buckets) + 1) * buckets.shape[1]
        return {
            "word": batch["word"],
            "n": batch["n"],
            "entries": to_list_array(entries, offsets),
        }

    schema = "word string, n long, entries array<struct<bucket: long, side: byte>>"
    bucketed = stage(
        map_batches(words.select("word", "n"), compute_buckets, schema, _BATCH_BYTES),
        "signatures",
    )
    shorter_length = length("word") - greatest("side", lit(0))
    return bucketed.select("word", "n", inline("entries")).withColumns(
        {"head": lit(0), "open": shorter_length, "tail": lit(0)}
    )


def _bisect_entries(entries: DataFrame) -> DataFrame:
    """Split each entry in two, one for each half of the `open` range that could contain the edit."""
    head, tail = col("head"), col("tail")
    first_length = expr("int(open div 2)")
    second_length = expr("int(open - open div 2)")
    edit_in_second = {
        "bucket": xxhash64("bucket", lit("head"), left("word", head + first_length)),
        "head": head + first_length,
        "open": second_length,
        "tail": tail,
    }
    edit_in_first = {
        "bucket": xxhash64("bucket", lit("tail"), right("word", tail + second_length)),
        "head": head,
        "open": first_length,
        "tail": tail + second_length,
    }
    return entries.select(
        "word", "n", "side", explode_variants(edit_in_second, edit_in_first)
    )


def _verified(entries: DataFrame) -> DataFrame:
    """Return the pairs at edit distance 1 in each bucket. Both sides of the self-join reuse one shuffle."""
    entries = entries.select("bucket", "word", "n", "side")
    other_entries = entries.toDF("bucket", "other", "other_n", "other_side")
    side = col("side")
    is_candidate = (side < col("other_side")) | (
        (side == _EQUAL) & (col("word") < col("other"))
    )
    is_single_edit = when(is_candidate, levenshtein("word", "other", 1) == 1)
    return (
        entries.join(other_entries, "bucket")
        .where(is_single_edit)
        .select("word", "n", "other", "other_n")
    )
