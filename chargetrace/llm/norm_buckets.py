"""Exact top-k inner product search over sparse vectors using norm buckets (LEMP; Teflioudi, Gemulla and Mykytiuk, 2015).

Vectors are sorted by descending norm and split into buckets. A query's *threshold* is its k-th best score so far.

1. A score is bounded by the product of the two norms (Cauchy-Schwarz). Once that bound is below the threshold for a
   bucket's largest norm, the query skips that bucket and all later ones.
2. Within a bucket, only the query's high-weight *focus* coordinates are scanned. The remaining contribution is bounded
   by the bucket's per-coordinate maximums, and by the residual norms of the query and vector outside the focus.
3. Candidates whose upper bound reaches the threshold are rescored with integer arithmetic. Floating point is used only
   for pruning, with a safety margin.

All values are positive.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from chargetrace.llm.ragged import Ragged, concat_ranges, run_offsets, iter_batch_slices

# Start a new bucket when norms drop below this fraction of the bucket's maximum, subject to the size limits below.
_NORM_RATIO = 0.9
_SMALLEST_BUCKET, _LARGEST_BUCKET = 128, 1024
# Maximum fraction of the threshold that coordinates outside the focus may contribute.
_TAIL_FRACTION = 0.3
_MARGIN = 1 + 1e-6
_VALUES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SparseVectors:
    """Sparse vectors stored as one ``coordinates`` row per vector and a parallel array of integer ``values``."""

    coordinates: Ragged
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.coordinates)

    @cached_property
    def norms(self) -> np.ndarray:
        """The L2 norm of each vector."""
        return np.sqrt(self.coordinates.sums(np.square(self.values, dtype=float)))

    def take(self, rows: np.ndarray) -> Self:
        """Return the vectors at the given row indices, in that order."""
        return type(self)(
            self.coordinates.take(rows),
            Ragged(self.values, self.coordinates.offsets).take(rows).values,
        )


class Bucket:
    """An inverted index over nonzero vectors of similar norm, with one sorted posting list per coordinate."""

    def __init__(self, vectors: SparseVectors, ids: np.ndarray) -> None:
        self.ids, self.norms = ids, vectors.norms
        keys = (
            vectors.coordinates.values.astype(np.int64) * len(ids)
            + vectors.coordinates.row_numbers()
        )
        order = keys.argsort()
        self._keys = keys[order]
        self._values = vectors.values[order]
        coordinates, self._members = np.divmod(self._keys, len(ids))
        self._lists = run_offsets(coordinates)
        self._listed = coordinates[self._lists[:-1]]
        self._greatest = np.maximum.reduceat(self._values, self._lists[:-1])

    def candidates(
        self, queries: SparseVectors, thresholds: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and member indices of the pairs that survive pruning.

        Each query's coordinates should be sorted by ascending weight.
        """
        terms = queries.coordinates
        query_idx = queries.coordinates.row_numbers()
        weights = queries.values.astype(float)
        list_idx = self._listed.searchsorted(terms.values).clip(
            max=len(self._listed) - 1
        )
        term_bounds = np.where(
            self._listed[list_idx] == terms.values,
            weights * self._greatest[list_idx],
            0,
        )
        prefix_sums = np.append(0, term_bounds.cumsum())
        low_impact = (
            prefix_sums[1:] - prefix_sums[terms.offsets[query_idx]]
            < _TAIL_FRACTION * thresholds[query_idx]
        )
        focus = ~low_impact & (term_bounds > 0)
        tail = low_impact & (term_bounds > 0)
        focus_scores, focus_sq_norms = self._focus_sums(
            len(queries), query_idx[focus], list_idx[focus], weights[focus]
        )

        if len(self.ids) >= k:
            # Focus scores are lower bounds on full scores, so at least k members reach the k-th best focus score.
            thresholds = np.maximum(
                thresholds, np.partition(focus_scores, -k, axis=1)[:, -k]
            )
        residual_sq_norms = np.maximum(self.norms**2 * _MARGIN - focus_sq_norms, 0)
        norm_bounds = np.sqrt(
            terms.sums(tail * weights**2)[:, None] * residual_sq_norms
        )
        upper_bounds = focus_scores + np.minimum(
            norm_bounds, terms.sums(tail * term_bounds)[:, None]
        )
        return np.nonzero(upper_bounds * _MARGIN >= thresholds[:, None])

    def scores(self, queries: SparseVectors, member_idx: np.ndarray) -> np.ndarray:
        """Compute the exact inner product of each query with its corresponding bucket member."""
        terms = queries.coordinates
        keys = terms.values.astype(np.int64) * len(self.ids) + member_idx.repeat(
            terms.lengths
        )
        positions = self._keys.searchsorted(keys).clip(max=len(self._keys) - 1)
        return terms.sums(
            np.where(
                self._keys[positions] == keys,
                self._values[positions] * queries.values,
                0,
            )
        )

    def _focus_sums(
        self,
        n_queries: int,
        query_idx: np.ndarray,
        list_idx: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Compute the inner product and squared member norm over the focus coordinates, per (query, member) pair."""
        sums = np.zeros((2, n_queries * len(self.ids)))
        sizes = np.diff(self._lists)[list_idx]
        for batch in iter_batch_slices(sizes, _VALUES_PER_BATCH):
            positions = concat_ranges(self._lists[list_idx[batch]], sizes[batch])
            flat_idx = (query_idx[batch] * len(self.ids)).repeat(
                sizes[batch]
            ) + self._members[positions]
            values = self._values[positions].astype(float)
            sums[0] += np.bincount(
                flat_idx, values * weights[batch].repeat(sizes[batch]), sums.shape[1]
            )
            sums[1] += np.bincount(flat_idx, values * values, sums.shape[1])
        return sums.reshape(2, n_queries, -1)


def iter_norm_buckets(vectors: SparseVectors, ids: np.ndarray) -> Iterator[Bucket]:
    """Lazily yield buckets of nonzero vectors in descending norm order."""
    order = np.argsort(-vectors.norms)[: np.count_nonzero(vectors.norms)]
    negated_norms, start = -vectors.norms[order], 0
    while start < len(order):
        n_similar = (
            negated_norms.searchsorted(_NORM_RATIO * negated_norms[start], "right")
            - start
        )
        members = order[
            start : start + np.clip(n_similar, _SMALLEST_BUCKET, _LARGEST_BUCKET)
        ]
        yield Bucket(vectors.take(members), ids[members])
        start += len(members)


class TopKScores:
    """The running top ``k`` positive scores for each query, with ties broken by the smaller id."""

    def __init__(self, queries: SparseVectors, k: int) -> None:
        terms = queries.coordinates
        order = np.lexsort((queries.values, terms.row_numbers()))
        self._queries = SparseVectors(
            Ragged(terms.values[order], terms.offsets), queries.values[order]
        )
        self._k = k
        self._bars = np.ones(len(queries))
        self.queries, self.ids, self.scores = np.empty((3, 0), np.int64)
        self.rescored = 0

    def visit(self, bucket: Bucket) -> bool:
        """Update the top-k results with a bucket's vectors.

        Return False if its norms, and therefore all smaller ones, are too small to reach any query's threshold.
        """
        active_idx = np.flatnonzero(
            self._queries.norms * bucket.norms.max() * _MARGIN >= self._bars
        )
        if not len(active_idx):
            return False
        active_queries = self._queries.take(active_idx)
        query_idx, member_idx = bucket.candidates(
            active_queries, self._bars[active_idx], self._k
        )
        self.rescored += len(query_idx)
        for batch in iter_batch_slices(
            active_queries.coordinates.lengths[query_idx], _VALUES_PER_BATCH
        ):
            scores = bucket.scores(
                active_queries.take(query_idx[batch]), member_idx[batch]
            )
            self._admit(
                active_idx[query_idx[batch]], bucket.ids[member_idx[batch]], scores
            )
        return True

    def _admit(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        candidates = np.stack([query_idx, ids, scores])[
            :, scores >= self._bars[query_idx]
        ]
        merged = np.hstack([[self.queries, self.ids, self.scores], candidates])
        merged = merged[:, np.lexsort((merged[1], -merged[2], merged[0]))]
        rank = np.arange(merged.shape[1]) - merged[0].searchsorted(merged[0])
        self.queries, self.ids, self.scores = merged[:, rank < self._k]
        kth_best = merged[:, rank == self._k - 1]
        self._bars[kth_best[0]] = kth_best[2]
