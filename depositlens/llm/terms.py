"""Count the terms (words and their prefix stems) in a batch of texts."""

from __future__ import annotations

from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from depositlens.llm.block_max import SparseRows
from depositlens.llm.workers import to_list_array, lengths_to_offsets, from_list_array

STEM_MARKER = "*"
# Out-of-vocabulary words are counted under this term, which cannot collide with a word or stem.
OOV_TOKEN = "?"

_TEXT_BATCH_SIZE = 64
_STEM_LENGTHS = (5, 7)
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


def count_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[SparseRows, pa.Array]:
    """Return a sparse document-term count matrix and its vocabulary.

    Words are lowercased sequences of letters and digits. Stems such as `idiot*` let the forms of a
    word share a feature, which helps when examples are scarce. The vocabulary defaults to all terms
    in `texts`; if provided, it must end with `OOV_TOKEN`.
    """
    tokenized = pc.ascii_split_whitespace(texts)
    tokens = tokenized.flatten().dictionary_encode()
    terms, token_ids, word_count = _tokens_to_terms(tokens.dictionary)
    if vocabulary is None:
        vocabulary = terms.unique()
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    term_ids = np.append(
        term_ids[:word_count] % max(len(vocabulary), 1), term_ids[word_count:]
    )
    term_ids, token_ids = term_ids[term_ids >= 0], token_ids[term_ids >= 0]
    term_offsets = lengths_to_offsets(
        np.bincount(token_ids, minlength=len(tokens.dictionary))
    )
    terms_by_token = to_list_array(
        term_ids[np.argsort(token_ids, kind="stable")], term_offsets
    )

    # Each occurrence takes tens of bytes until aggregated, so count in small chunks of texts.
    vocab_size = max(len(vocabulary), 1)
    token_bounds = lengths_to_offsets(tokenized.value_lengths().to_numpy())
    chunk_counts = [np.empty((2, 0), np.int64)]
    for chunk_start in range(0, len(texts), _TEXT_BATCH_SIZE):
        chunk_bounds = token_bounds[chunk_start : chunk_start + _TEXT_BATCH_SIZE + 1]
        chunk_terms, bounds = from_list_array(
            terms_by_token.take(tokens.indices[chunk_bounds[0] : chunk_bounds[-1]])
        )
        row_starts = (chunk_start + np.arange(len(chunk_bounds) - 1)) * vocab_size
        flat_indices = (
            np.repeat(row_starts, np.diff(bounds[chunk_bounds - chunk_bounds[0]]))
            + chunk_terms
        )
        chunk_counts.append(np.unique(flat_indices, return_counts=True))
    flat_indices, counts = map(np.concatenate, zip(*chunk_counts))
    bounds = np.searchsorted(flat_indices, np.arange(len(texts) + 1) * vocab_size)
    return (
        SparseRows(bounds, (flat_indices % vocab_size).astype(np.int32), counts),
        vocabulary,
    )


def _tokens_to_terms(tokens: pa.Array) -> tuple[pa.Array, np.ndarray, int]:
    """Return the terms (words, then stems), each term's token index, and the number of words."""
    words, token_ids = _tokens_to_words(tokens)
    lengths = pc.utf8_length(words).to_numpy()
    terms = [words.filter(lengths > 0)]
    term_token_ids = [token_ids[lengths > 0]]
    for stem_length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(
            words.filter(lengths >= stem_length), 0, stem_length
        )
        terms.append(pc.binary_join_element_wise(stems, STEM_MARKER, ""))
        term_token_ids.append(token_ids[lengths >= stem_length])
    return pa.concat_arrays(terms), np.concatenate(term_token_ids), len(terms[0])


def _tokens_to_words(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split tokens into lowercase words and return them with each word's token index.

    Most tokens are a single word once punctuation is trimmed, so they skip the slow regex split.
    """
    trimmed = pc.ascii_trim(pc.utf8_lower(tokens), punctuation)
    is_word = pc.utf8_is_alnum(trimmed).to_numpy(zero_copy_only=False)
    simple_ids = np.flatnonzero(is_word)
    compound_ids = np.flatnonzero(~is_word)
    split_words = pc.split_pattern_regex(
        trimmed.take(compound_ids), _WORD_SEPARATOR_PATTERN
    )
    token_ids = np.append(
        simple_ids, compound_ids[split_words.value_parent_indices().to_numpy()]
    )
    return (
        pa.concat_arrays([trimmed.take(simple_ids), split_words.flatten()]),
        token_ids,
    )
