"""Compute 64-bit hashes of the words, n-grams and shingle sets in a batch of texts."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from depositlens.llm.workers import to_list_array, lengths_to_offsets

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class RaggedHashes(NamedTuple):
    """Ragged array of unsigned hashes, where text `i` has `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of hashes in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each hash belongs to."""
        return np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)

    def of_texts(self, mask: np.ndarray) -> RaggedHashes:
        """Filter texts by a boolean mask."""
        return RaggedHashes(
            self.values[np.repeat(mask, self.sizes)],
            lengths_to_offsets(self.sizes[mask]),
        )

    def where(self, mask: np.ndarray) -> RaggedHashes:
        """Filter hashes by a boolean mask, keeping every text."""
        return RaggedHashes(self.values[mask], lengths_to_offsets(mask)[self.bounds])

    def column(self) -> pa.ListArray:
        """Return the hashes as an `array<long>` column."""
        return to_list_array(self.values.view(np.int64), self.bounds)

    def fingerprints(self) -> list[int]:
        """Return a 63-bit digest of each text's hashes."""
        return [
            xxh3_64_intdigest(self.values[a:b]) >> 1
            for a, b in pairwise(self.bounds.tolist())
        ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values that mixes all bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_words(texts: pa.Array) -> RaggedHashes:
    """Lowercase A-Z, split on ASCII whitespace and hash each word."""
    tokenized = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = tokenized.flatten().cast(pa.binary()).dictionary_encode()
    unique_words = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    word_hashes = RaggedHashes(
        hashes[words.indices.to_numpy()],
        lengths_to_offsets(tokenized.value_lengths().to_numpy()),
    )
    return word_hashes.where(word_hashes.values != xxh3_64_intdigest(b""))


def rolling_reduce(
    values: np.ndarray, window_size: int, combine: Callable, covered: int = 1
) -> np.ndarray:
    """Reduce over sliding windows of `window_size` words by repeatedly doubling the window.

    Each input value already represents `covered` words. Results for windows that extend past the
    end of their text are invalid.
    """
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = combine(values, np.roll(values, -step))
        covered = covered + step
    return values


def joined_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise. The result depends on argument order."""
    return mix64(first * GOLDEN_GAMMA + second)


def hash_ngrams(words: RaggedHashes, n: int) -> np.ndarray:
    """Return the hash of the n-gram starting at each word."""
    return rolling_reduce(words.values, n, joined_hashes)


def ngram_start_mask(words: RaggedHashes, n: int) -> np.ndarray:
    """Return a mask of the words that start a complete n-gram within their text."""
    return np.arange(len(words.values)) + n <= np.repeat(words.bounds[1:], words.sizes)


def build_shingle_sets(words: RaggedHashes, n: int) -> RaggedHashes:
    """Return each text's sorted, distinct n-gram hashes.

    A non-empty text with fewer than `n` words yields a single shingle.
    """
    ngrams = hash_ngrams(words, n).copy()
    is_shingle = ngram_start_mask(words, n)
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= n:
            ngrams[start : end - n + 1].sort()
        elif end > start:
            ngrams[start], is_shingle[start] = (
                xxh3_64_intdigest(words.values[start:end]),
                True,
            )
    is_first = ngrams != np.roll(ngrams, 1)
    is_first[words.bounds[:-1][words.sizes > 0]] = True
    return RaggedHashes(ngrams, words.bounds).where(is_shingle & is_first)
