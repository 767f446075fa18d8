"""Locality-sensitive hashing (LSH) of unit vectors using the Voronoi cells of the E8 lattice.

Each hash table projects a vector onto several blocks of eight random coordinates and decodes each
block to its nearest E8 point. Together, these points identify a cell. E8 is the best known
quantizer in eight dimensions, so it separates nearby vectors less often than a grid of equal cell
volume (Jegou et al., "Query-adaptive locality sensitive hashing", 2008). Each vector also probes
the adjacent cells across its nearest cell boundaries (multi-probe LSH).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache
from itertools import islice, product

import numpy as np

# Standard deviation, per projected coordinate, of the difference between two vectors at the
# threshold. At this scale, each extra block cuts collisions between unrelated vectors about 20x.
_SPREAD = 0.15
_BLOCK_SELECTIVITY = 20
_NUM_TRIALS = 4000

# A false positive is a pair of vectors that share a cell but are not linked. Verifying one shuffles
# both vectors, which is assumed to cost as much as this many keys.
_KEYS_PER_FALSE_POSITIVE = 100
# An extra block nearly doubles the table count, so tolerate this many false positives per vector.
_FALSE_POSITIVE_TOLERANCE = 4
# Minimum number of observed collisions for a reliable rate estimate.
_MIN_COLLISIONS = 30


@cache
def neighbour_steps() -> np.ndarray:
    """Return the 240 shortest vectors of E8, which are the offsets to a cell's adjacent cells."""
    points = np.array([*product((-1, 0, 1), repeat=8), *product((-0.5, 0.5), repeat=8)])
    return points[((points**2).sum(axis=1) == 2) & (points.sum(axis=1) % 2 == 0)]


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each row by comparing candidates from the two D8 cosets."""
    integer_points = _nearest_d8_points(points)
    half_integer_points = _nearest_d8_points(points - 0.5) + 0.5
    is_integer_nearer = ((points - integer_points) ** 2).sum(axis=1) <= (
        (points - half_integer_points) ** 2
    ).sum(axis=1)
    return np.where(is_integer_nearer[:, None], integer_points, half_integer_points)


def _nearest_d8_points(points: np.ndarray) -> np.ndarray:
    """Round each row; if its sum is odd, round the largest-error coordinate the other way."""
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    max_error_idx = odd_rows, np.abs(points[odd_rows] - rounded[odd_rows]).argmax(
        axis=1
    )
    rounded[max_error_idx] += np.where(
        points[max_error_idx] >= rounded[max_error_idx], 1, -1
    )
    return rounded


@dataclass(frozen=True)
class LatticeHash:
    """LSH with `tables` hash tables, each using `blocks` lattices and `1 + probes` keys per vector."""

    scale: float
    blocks: int
    tables: int
    probes: int = 7
    seed: int = 0

    @classmethod
    def tuned(
        cls,
        threshold: float,
        num_vectors: int,
        recall: float,
        sample: Sequence[np.ndarray] = (),
    ) -> LatticeHash:
        """Choose enough blocks that most of `num_vectors` unrelated vectors do not collide, and
        enough tables that a pair exactly at the cosine threshold collides with probability `recall`.

        Embeddings are often anisotropic, so unrelated ones collide far more often than orthogonal
        ones would. `sample` holds one matrix of unit vectors per dimensionality. Blocks are added
        while the false positives they eliminate in the sample cost more than the extra tables they
        require. The sample affects only cost, not recall.
        """
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError(
                "the threshold and the recall must lie strictly between 0 and 1"
            )
        blocks = 1 + math.ceil(math.log(max(num_vectors, 2), _BLOCK_SELECTIVITY))
        best = cls(
            _SPREAD / math.sqrt(2 - 2 * threshold),
            blocks,
            _num_tables_for_recall(blocks, recall),
        )
        rates = islice(
            _estimate_false_positive_rates(best.scale, sample, threshold),
            blocks - 1,
            None,
        )
        false_positives = best._strangers(num_vectors, next(rates))
        while false_positives > _FALSE_POSITIVE_TOLERANCE:
            if (
                _estimate_collision_probability(blocks := best.blocks + 1) * _NUM_TRIALS
                < _MIN_COLLISIONS
            ):
                break
            candidate = replace(
                best, blocks=blocks, tables=_num_tables_for_recall(blocks, recall)
            )
            candidate_false_positives = candidate._strangers(num_vectors, next(rates))
            extra_keys = (candidate.tables - best.tables) * (1 + best.probes)
            if (
                false_positives - candidate_false_positives
            ) * _KEYS_PER_FALSE_POSITIVE <= extra_keys:
                break
            best = candidate
            false_positives = candidate_false_positives
        return best

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the 64-bit keys of the cells that each unit vector probes across all tables."""
        keys = []
        for table in range(self.tables):
            rng = np.random.default_rng([self.seed, table, vectors.shape[1]])
            projection = rng.normal(0, self.scale, (vectors.shape[1], 8 * self.blocks))
            # The lattice has period 2 along each axis, so this shift is uniform over a cell.
            shift = rng.uniform(0, 2, 8 * self.blocks)
            keys.append(
                self._cells(vectors @ projection + shift, rng.integers(1 << 62))
            )
        return np.hstack(keys)

    def _strangers(self, num_vectors: int, rate: float) -> float:
        """Return the expected false-positive pairs per vector, given their `rate` in one table."""
        return self.tables * num_vectors * rate / 2

    def _cells(self, projected: np.ndarray, salt: int) -> np.ndarray:
        """Return the home and probe cell keys for one table.

        Keys are linear in the cell coordinates, so stepping to an adjacent cell adds a constant.
        """
        steps = neighbour_steps()
        weights = (
            np.random.default_rng(salt).integers(1 << 62, size=(self.blocks, 8)) | 1
        )
        points = projected.reshape(-1, 8)
        lattice_points = nearest_lattice_points(points)
        home_keys = (2 * lattice_points).astype(np.int64).reshape(
            projected.shape
        ) @ weights.ravel() + salt
        probe_scores = ((points - lattice_points) @ steps.T).reshape(len(projected), -1)
        probe_indices = np.argpartition(-probe_scores, self.probes, axis=1)[
            :, : self.probes
        ]
        key_offsets = (weights @ (2 * steps).astype(np.int64).T).ravel()
        return np.column_stack(
            [home_keys, home_keys[:, None] + key_offsets[probe_indices]]
        )


@cache
def _estimate_collision_probability(blocks: int) -> float:
    """Estimate the probability that a pair at the threshold collides in one table.

    After projection, such a pair differs by Gaussian noise regardless of the data, so the
    probability is estimated by simulating that noise.
    """
    table = LatticeHash(1, blocks, tables=1)
    rng = np.random.default_rng(0)
    points = rng.uniform(0, 2, (_NUM_TRIALS, 8 * blocks))
    cells = table._cells(points, 0), table._cells(rng.normal(points, _SPREAD), 0)
    return (cells[0][:, :, None] == cells[1][:, None, :]).any(axis=(1, 2)).mean()


def _num_tables_for_recall(blocks: int, recall: float) -> int:
    return math.ceil(
        math.log1p(-recall) / math.log1p(-_estimate_collision_probability(blocks))
    )


def _estimate_false_positive_rates(
    scale: float, sample: Sequence[np.ndarray], threshold: float
) -> Iterator[float]:
    """Yield the fraction of pairs that are false positives in one table of 1, 2, 3, ... blocks.

    Each group of duplicates is represented by its first member, since only a bucket's pivot is
    verified against all members. Once the sample has too few collisions, later rates are
    extrapolated using the last observed decay factor.
    """
    num_pairs = max(math.comb(sum(map(len, sample)), 2), 1)
    deduplicated = [
        rows[~np.tril(rows @ rows.T >= threshold, -1).any(axis=1)] for rows in sample
    ]
    table, rate, collisions = LatticeHash(scale, 0, tables=1), 1.0, _MIN_COLLISIONS
    while collisions >= _MIN_COLLISIONS:
        table = replace(table, blocks=table.blocks + 1)
        collisions = sum(_count_collisions(table, vectors) for vectors in deduplicated)
        rate, decay = collisions / num_pairs, collisions / num_pairs / rate
        yield rate
    while True:
        rate *= decay
        yield rate


def _count_collisions(table: LatticeHash, vectors: np.ndarray) -> int:
    collides = np.zeros((len(vectors), len(vectors)), bool)
    for left, right in product(table.cells(vectors).T.copy(), repeat=2):
        collides |= left[:, None] == right
    return int(np.triu(collides, 1).sum())
