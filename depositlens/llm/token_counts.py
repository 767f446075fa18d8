"""Exact token counts for every prefix of a text, computed by dynamic programming.

Token offsets do not determine how a truncated text encodes, and the count is not even monotonic:
one more character can merge two tokens. However, removing the last token from a BPE encoding
leaves the encoding of the shorter text, so it is enough to derive each prefix's last token from
those of the shorter prefixes:

    count[i] = count[i - size of last[i]] + 1

The counts are returned as a column that can be persisted. Truncation and token budget queries are
then column expressions over it and need no re-encoding.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import accumulate, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    get,
    least,
    lit,
    size,
    transform,
    when,
)

from depositlens.llm.documents import select_texts
from depositlens.llm.vocabulary import (
    byte_characters,
    split_into_chunks,
    load_tokenizer_definition,
    split_pieces,
)
from depositlens.llm.workers import (
    Columns,
    to_list_array,
    lengths_to_offsets,
    from_binary_array,
    from_list_array,
    map_batches,
)

_MERGE_CACHE_SIZE = 500_000


def count_prefix_tokens(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Return `doc_id`, `text`, `n_tokens` and per-character `prefix_tokens` for each document.

    Entry `i` (1-based) is the token count of the first `i` characters when encoded on their own
    with a byte-level BPE `.json` file. A special token that appears in the text counts as one
    token, and none are added. Null text is treated as empty, and there is no length limit. Null ids
    and duplicate rows are preserved, and other columns are ignored. Empty input gives empty output.
    """
    if not vocabulary_file.endswith(".json"):
        raise ValueError("prefix counts need the merge list of a .json vocabulary")
    definition_bc = docs.sparkSession.sparkContext.broadcast(
        load_tokenizer_definition(vocabulary_file)
    )

    def count_batch(batch: pa.RecordBatch) -> Columns:
        counts = _get_prefix_counter(definition_bc.value).of_texts(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "text": batch["text"],
            "prefix_tokens": counts,
        }

    schema = "doc_id long, text string, prefix_tokens array<int>"
    counts_df = map_batches(select_texts(docs), count_batch, schema)
    return counts_df.withColumn("n_tokens", tokens_in_prefix(size("prefix_tokens")))


def tokens_in_prefix(num_chars: Column | int) -> Column:
    """Return the token count of the first `num_chars` characters, or the whole text if shorter."""
    last_index = least(lit(num_chars), size("prefix_tokens")) - 1
    return coalesce(get("prefix_tokens", last_index.cast("int")), lit(0)).cast("long")


def longest_prefix_within(budget: Column | int) -> Column:
    """Return the character length of the longest prefix that encodes to at most `budget` tokens."""
    valid_lengths = transform(
        "prefix_tokens", lambda count, i: when(count <= budget, i + 1)
    )
    return coalesce(array_max(valid_lengths), lit(0))


def truncate_to_tokens(budget: Column | int) -> Column:
    """Return the longest prefix of `text` that encodes to at most `budget` tokens."""
    return F.left("text", longest_prefix_within(budget))


class _MergeCache(dict):
    """Maps `left << 32 | token` to the first token BPE merges from `token` and the preceding text.

    Encoded on its own, the preceding text ends in `left`. At earlier merge steps it ended in the
    right half of `left`, before that in that half's right half, and so on. `token` can merge with
    one of these only if that merge comes before the one that consumed it; the value is 0 if there
    is no such merge. Token ids follow merge order after the 256 bytes. Entries are computed lazily.
    """

    def __init__(self, model: dict):
        token_ids = {
            chr(code_point): byte for byte, code_point in byte_characters().items()
        }
        self._pairs: dict[tuple[int, int], int] = {}
        self.sizes = [1] * 256
        self._right_halves = [-1] * 256
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left + right in token_ids or model.get("ignore_merges"):
                raise ValueError(
                    "prefix counts need exactly one way to make each token"
                )
            self._pairs[token_ids[left], token_ids[right]] = token_ids[left + right] = (
                len(self.sizes)
            )
            self.sizes.append(len(left + right))
            self._right_halves.append(token_ids[right])

    def __missing__(self, key: int) -> int:
        left, token = divmod(key, 1 << 32)
        earliest_merge, consumed_by = 0, len(self.sizes)
        while left >= 0:
            merged = self._pairs.get((left, token), consumed_by)
            if merged < consumed_by:
                earliest_merge = merged
            left, consumed_by = self._right_halves[left], left
        if len(self) >= _MERGE_CACHE_SIZE:
            self.clear()
        self[key] = earliest_merge
        return earliest_merge


class _PrefixCounter:
    """Computes prefix token counts for pre-tokenized pieces, then chunks, then whole texts."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._merges = _MergeCache(config["model"])
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), reverse=True
        )
        special_pattern = "|".join(map(re.escape, special_tokens)) or "(?!)"
        self._around_specials = re.compile(f"({special_pattern})").split
        self._is_irregular = re.compile(rf"\s\s|'[rvl]|{special_pattern}").search

    def of_texts(self, texts: pa.Array) -> pa.ListArray:
        """Return the prefix token counts of each text.

        A prefix usually splits into the same pieces as the whole text, so a chunk's counts are the
        cumulative counts of its pieces. The few chunks where this may not hold are recomputed.
        """
        chunks = split_into_chunks(texts)
        distinct_chunks = chunks.distinct.to_numpy(zero_copy_only=False)
        chunk_pieces = pa.array(
            map(split_pieces, distinct_chunks), pa.list_(pa.string())
        )
        pieces = chunk_pieces.flatten().dictionary_encode()
        piece_counts = self._of_pieces(pieces.dictionary).take(pieces.indices)
        chunk_counts = _concat_cumulative_counts(
            piece_counts, lengths_to_offsets(chunk_pieces.value_lengths().to_numpy())
        )
        counts, offsets = (array.copy() for array in from_list_array(chunk_counts))
        for i in compress(
            range(len(chunk_pieces)), map(self._is_irregular, distinct_chunks)
        ):
            counts[offsets[i] : offsets[i + 1]] = self._of_irregular(distinct_chunks[i])
        return _concat_cumulative_counts(
            to_list_array(counts, offsets).take(chunks.order), chunks.bounds
        )

    def _of_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Return each piece's counts, sorting first so that shared prefixes reuse the DP table."""
        order = pc.sort_indices(pieces).to_numpy()
        piece_bytes = pieces.take(order).cast(pa.binary())
        byte_counts = np.array(
            self._by_byte(piece_bytes.to_numpy(zero_copy_only=False)), np.int32
        )
        data, offsets = from_binary_array(piece_bytes)
        is_char_end = np.roll(data, -1) & 0xC0 != 0x80
        char_counts = to_list_array(
            byte_counts[is_char_end], lengths_to_offsets(is_char_end)[offsets]
        )
        return char_counts.take(np.argsort(order))

    def _by_byte(self, pieces: Iterable[bytes]) -> list[int]:
        """Apply the recurrence per byte, merging each new byte leftwards to find the last token."""
        merges, sizes = self._merges, self._merges.sizes
        result = []
        last_tokens = [0]
        counts = [0]
        prev_piece = b""
        for piece in pieces:
            end = 0
            for byte, prev_byte in zip(piece, prev_piece):
                if byte != prev_byte:
                    break
                end += 1
            del last_tokens[end + 1 :], counts[end + 1 :]
            for token in piece[end:]:
                start, end = end, end + 1
                while start and (merged := merges[last_tokens[start] | token]):
                    token, start = merged, end - sizes[merged]
                last_tokens.append(token << 32)
                counts.append(counts[start] + 1)
            result += counts[1:]
            prev_piece = piece
        return result

    def _of_irregular(self, chunk: str) -> list[int]:
        """Return a chunk's counts, treating a special token as plain text until it is complete."""
        *parts, tail = self._around_specials(chunk)
        counts, total = [], 0
        for plain_text, special_token in zip(parts[::2], parts[1::2]):
            partial_counts = self._of_plain(plain_text + special_token[:-1], total)
            total = (self._of_plain(plain_text, total) or [total])[-1] + 1
            counts += [*partial_counts, total]
        return counts + self._of_plain(tail, total)

    def _of_plain(self, text: str, total: int) -> list[int]:
        """Return counts offset by `total`, handling both cases where a prefix splits differently."""
        counts: list[int] = []
        prev_piece, prev_total = "", total
        for piece in split_pieces(text):
            byte_counts = self._by_byte([piece.encode()])
            counts += [
                total + byte_counts[n - 1]
                for n in accumulate(len(c.encode()) for c in piece)
            ]
            if prev_piece.isspace() and piece[0].isspace():
                # The last character of a whitespace run joins the next piece only if text follows.
                resplit_counts = (
                    self._by_byte([p.encode()])
                    for p in split_pieces(prev_piece + piece[0])
                )
                counts[-len(piece)] = prev_total + sum(
                    piece_counts[-1] for piece_counts in resplit_counts
                )
            elif piece in ("'re", "'ve", "'ll"):
                # An incomplete contraction splits into an apostrophe and a one-letter word.
                counts[-2] = total + 2
            prev_piece, prev_total, total = piece, total, total + byte_counts[-1]
        return counts


def _concat_cumulative_counts(
    parts: pa.ListArray, group_offsets: np.ndarray
) -> pa.ListArray:
    """Concatenate the parts in each group, adding the total of the group's earlier parts to each."""
    counts, offsets = from_list_array(parts)
    running_totals = lengths_to_offsets(counts[offsets[1:] - 1])
    base_counts = running_totals[:-1] - np.repeat(
        running_totals[group_offsets[:-1]], np.diff(group_offsets)
    )
    return to_list_array(
        counts + np.repeat(base_counts, np.diff(offsets)), offsets[group_offsets]
    )


@lru_cache(maxsize=1)
def _get_prefix_counter(definition: str) -> _PrefixCounter:
    """Return the prefix counter, cached so that it is built once per Python worker."""
    return _PrefixCounter(definition)
