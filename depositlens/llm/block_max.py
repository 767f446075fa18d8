"""Exact top-k dot products over sparse vectors, using a block-max inverted index.

All posting lists are split into blocks at the same row boundaries, and the index stores each term's
maximum weight per block (Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes",
2011). These maxima give an upper bound on the score of any row in a block, so blocks are scored in
descending order of that bound until no remaining block can change the top k.

Queries are processed in batches. The longest posting lists, which nearly every query needs, are
also stored as a dense matrix per block, so their contribution takes one matrix multiplication.
"""

from __future__ import annotations

from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np

_DENSE_TERMS = 512
_QUERY_BATCH_SIZE = 384
_ENTRY_BATCH_SIZE = 1 << 16
_LINE_BATCH_SIZE = 16
# A rank packs the fixed-point score (high bits) and inverted row index (low bits) into one integer.
_SCORE_SCALE = 1 << 30
_MAX_ROW_INDEX = (1 << 32) - 1


class SparseRows(NamedTuple):
    """CSR matrix. Row `i` is the slice `bounds[i]:bounds[i + 1]` of `values` and sorted `terms`."""

    bounds: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    @property
    def row_count(self) -> int:
        """The number of rows."""
        return len(self.bounds) - 1

    @property
    def rows(self) -> np.ndarray:
        """The row index of each stored value."""
        return np.repeat(np.arange(self.row_count), np.diff(self.bounds))

    def part(self, first: int, stop: int) -> SparseRows:
        """Return the rows from `first` (inclusive) to `stop` (exclusive)."""
        bounds = self.bounds[first : stop + 1]
        entries = slice(bounds[0], bounds[-1])
        return SparseRows(bounds - bounds[0], self.terms[entries], self.values[entries])


class _BlockHits(NamedTuple):
    """Term matches in one block, as parallel arrays of query index, cell and query term weight."""

    askers: np.ndarray
    cells: np.ndarray
    values: np.ndarray


class BlockMaxIndex:
    """A block-max inverted index over unit vectors with positive values.

    Rows are sorted by their dominant term (highest weight times document frequency), which clusters
    similar rows in the same block. A *cell* holds the postings of one term in one block.
    """

    def __init__(self, vectors: SparseRows, term_count: int, block_rows: int = 512):
        rows = vectors.rows
        doc_freqs = np.bincount(vectors.terms, minlength=term_count)
        entry_order = np.lexsort((vectors.values * doc_freqs[vectors.terms], rows))
        top_entries = entry_order[vectors.bounds[1:][np.diff(vectors.bounds) > 0] - 1]
        sorted_rows = rows[
            top_entries[
                np.lexsort((vectors.values[top_entries], vectors.terms[top_entries]))
            ]
        ]
        row_positions = np.zeros(vectors.row_count, np.int32)
        row_positions[sorted_rows] = np.arange(len(sorted_rows))
        self._rows = np.pad(sorted_rows, (0, -len(sorted_rows) % block_rows)).reshape(
            -1, block_rows
        )

        order = np.lexsort((row_positions[rows], vectors.terms))
        terms = vectors.terms[order]
        self._weights = vectors.values[order]
        blocks, offsets = np.divmod(row_positions[rows[order]], block_rows)
        self._offsets = offsets.astype(np.min_scalar_type(block_rows - 1))
        starts = np.flatnonzero(
            np.diff(terms, prepend=-1) | np.diff(blocks, prepend=-1)
        )
        self._cell_bounds = np.append(starts, len(terms)).astype(np.int32)
        self._cell_blocks = blocks[starts].astype(np.min_scalar_type(len(self._rows)))
        self._cell_maxima = np.maximum.reduceat(self._weights, starts)
        self._term_bounds = np.searchsorted(terms[starts], np.arange(term_count + 1))
        self._dense_terms = np.argsort(-doc_freqs, kind="stable")[:_DENSE_TERMS].copy()
        self._columns = np.full(term_count, -1, np.int16)
        self._columns[self._dense_terms] = np.arange(len(self._dense_terms))

    def nearest(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` row indices and dot products for each unit query vector, best first.

        Scores are rounded to about nine decimal places, and ties go to the lower row index. If
        fewer than `k` rows share a term with the query, results are padded with row -1 and score 0.
        """
        ranks = np.zeros((queries.row_count, k), np.int64)
        start = 0
        while start < queries.row_count:
            max_stop = np.searchsorted(
                queries.bounds, queries.bounds[start] + _ENTRY_BATCH_SIZE
            )
            stop = min(max_stop, start + _QUERY_BATCH_SIZE)
            ranks[start:stop], start = (
                self._best_ranks(queries.part(start, stop), k),
                stop,
            )
        scaled_scores, inverted_rows = np.divmod(
            np.sort(ranks)[:, ::-1], _MAX_ROW_INDEX + 1
        )
        return (
            np.where(scaled_scores > 0, _MAX_ROW_INDEX - inverted_rows, -1),
            scaled_scores / _SCORE_SCALE,
        )

    def _best_ranks(self, queries: SparseRows, k: int) -> np.ndarray:
        """Return each query's top `k` packed ranks.

        Scores the block with the highest upper bound first, then the unpruned blocks in
        exponentially growing rounds.
        """
        shape = (queries.row_count, len(self._rows))
        query_ids = queries.rows
        columns = self._columns[queries.terms]
        dense = np.zeros((shape[0], len(self._dense_terms)))
        is_dense = columns >= 0
        dense[query_ids[is_dense], columns[is_dense]] = queries.values[is_dense]
        hits = self._hits(
            query_ids[~is_dense], queries.terms[~is_dense], queries.values[~is_dense]
        )

        upper_bounds = dense @ self._dense_maxima
        for block, (hit_query_ids, cells, values) in enumerate(hits):
            upper_bounds[:, block] += np.bincount(
                hit_query_ids, values * self._cell_maxima[cells], shape[0]
            )
        upper_bounds = np.ceil(upper_bounds * _SCORE_SCALE)
        block_priority = np.argsort(np.argsort(-upper_bounds))
        top_ranks = np.zeros((shape[0], k), np.int64)
        block_limit = 1
        while (
            is_candidate := upper_bounds >= np.maximum(top_ranks[:, :1] >> 32, 1)
        ).any():
            is_scheduled = is_candidate & (block_priority < block_limit)
            for block in np.flatnonzero(is_scheduled.any(axis=0)):
                query_mask = is_scheduled[:, block]
                scores = dense[query_mask] @ self._dense_blocks[block]
                scores += self._sparse_scores(query_mask, hits[block])
                scaled_scores = np.rint(scores * _SCORE_SCALE).astype(np.int64)
                merged = np.hstack(
                    [
                        top_ranks[query_mask],
                        scaled_scores << 32 | _MAX_ROW_INDEX - self._rows[block],
                    ]
                )
                top_ranks[query_mask] = np.partition(merged, -k)[:, -k:]
            upper_bounds[is_scheduled], block_limit = 0, block_limit * 8
        return top_ranks

    def _hits(
        self, query_ids: np.ndarray, terms: np.ndarray, values: np.ndarray
    ) -> list[_BlockHits]:
        """Return the cells that match the given query terms, grouped by block."""
        cells, counts = _expand_ranges(self._term_bounds, terms)
        entries = np.arange(len(terms)).repeat(counts)
        blocks = self._cell_blocks[cells]
        order = np.argsort(blocks, kind="stable")
        block_bounds = np.searchsorted(blocks[order], np.arange(len(self._rows) + 1))
        groups = (order[start:stop] for start, stop in pairwise(block_bounds))
        return [
            _BlockHits(query_ids[entries[group]], cells[group], values[entries[group]])
            for group in groups
        ]

    def _sparse_scores(self, query_mask: np.ndarray, hits: _BlockHits) -> np.ndarray:
        """Return the sparse terms' score contributions for one block, one row per selected query.

        Queries are processed in small batches so the postings and their sums stay in the CPU cache.
        """
        query_ids, cells, values = (column[query_mask[hits.askers]] for column in hits)
        output_rows = (np.cumsum(query_mask) - 1)[query_ids]
        width = self._rows.shape[1]
        scores = np.empty((query_mask.sum(), width))
        for start in range(0, len(scores), _LINE_BATCH_SIZE):
            batch = slice(
                *np.searchsorted(output_rows, [start, start + _LINE_BATCH_SIZE])
            )
            postings, counts = _expand_ranges(self._cell_bounds, cells[batch])
            flat_indices = ((output_rows[batch] - start) * width).repeat(
                counts
            ) + self._offsets.take(postings)
            products = values[batch].repeat(counts) * self._weights.take(postings)
            sums = scores[start : start + _LINE_BATCH_SIZE].reshape(-1)
            sums[:] = np.bincount(flat_indices, products, len(sums))
        return scores

    @cached_property
    def _dense_blocks(self) -> np.ndarray:
        """Weights indexed by (block, term, row), built lazily per worker to avoid serialization."""
        matrices = np.zeros(
            (len(self._rows), len(self._dense_terms), self._rows.shape[1])
        )
        for column, term in enumerate(self._dense_terms):
            cells = np.arange(*self._term_bounds[term : term + 2])
            postings, counts = _expand_ranges(self._cell_bounds, cells)
            blocks = self._cell_blocks[cells].repeat(counts)
            matrices[blocks, column, self._offsets[postings]] = self._weights[postings]
        return matrices

    @cached_property
    def _dense_maxima(self) -> np.ndarray:
        return self._dense_blocks.max(axis=2).T


def _expand_ranges(
    bounds: np.ndarray, range_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated positions of the selected ranges and the length of each range."""
    starts = bounds[range_indices]
    lengths = (bounds[range_indices + 1] - starts).astype(np.intp)
    positions = (starts + lengths - np.cumsum(lengths)).repeat(lengths)
    positions += np.arange(len(positions))
    return positions, lengths
