"""An impact-ordered index of integer vectors with score-at-a-time search (Anh and Moffat, 2006).

Every non-zero component is a posting. Postings with the same dimension, sign and quantised magnitude form a segment,
so each posting in a segment contributes the same amount to its row's score, to within half a quantisation step.
"""

import numpy as np

from chargetrace.llm.ragged import Ragged, lengths_to_offsets, run_offsets

_LEVELS = 64
# Fractions of the postings after which the search checks for early termination.
_PRUNING_CHECKPOINTS = (0.3, 0.45, 0.6, 0.8)
# Rescoring this fraction of the rows is cheaper than scanning more postings.
_RESCORE_FRACTION = 0.05
_ROUNDING_MARGIN = 1e-9


class ImpactIndex:
    """An impact-ordered index over the rows of an int64 matrix. Ties are broken by row order."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._vectors = vectors
        rows, dimensions = vectors.nonzero()
        values = vectors[rows, dimensions]
        self._step = int(np.abs(values).max(initial=0)) // _LEVELS + 1
        keys = (2 * dimensions + (values < 0)) * _LEVELS + np.abs(values) // self._step
        keys, rows = np.divmod(np.sort(keys * len(vectors) + rows), len(vectors))
        self._segments = Ragged(rows, run_offsets(keys))
        posting_list_ids, levels = np.divmod(keys[self._segments.offsets[:-1]], _LEVELS)
        self._dimension = posting_list_ids // 2
        self._value = (levels * self._step + (self._step - 1) / 2) * np.where(
            posting_list_ids % 2, -1, 1
        )

    def search(
        self, query: np.ndarray, k: int, excluded: slice = slice(0)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows outside ``excluded`` and their scores, by descending inner product."""
        candidates = self.possible_members(query, k, excluded)[0]
        scores = self._vectors[candidates] @ query
        top_k = np.argsort(-scores, kind="stable")[:k]
        return candidates[top_k], scores[top_k]

    def possible_members(
        self, query: np.ndarray, k: int, excluded: slice = slice(0)
    ) -> tuple[np.ndarray, int]:
        """Return a sorted superset of the top ``k`` row indices, including ties, and the number of postings read.

        Segments are scanned by descending impact, so an unread component can change a row's score by at most the next
        impact. This gives an upper bound on every score. The exact scores of the current top ``k`` rows give a lower
        bound on the ``k``-th best score, and rows that cannot reach it are pruned.
        """
        num_rows = len(self._vectors)
        scores = np.zeros(num_rows)
        components_read = np.zeros(num_rows, np.int64)
        scores[excluded] = -np.inf
        impacts = query[self._dimension] * self._value
        order = np.flatnonzero(impacts)
        order = order[np.argsort(-np.abs(impacts[order]))]
        if np.isfinite(scores).sum() <= k:
            return np.flatnonzero(np.isfinite(scores)), 0

        posting_offsets = lengths_to_offsets(self._segments.lengths[order])
        error_bound = np.abs(query).sum(dtype=float) * (
            (self._step - 1) / 2 + _ROUNDING_MARGIN * self._step * _LEVELS
        )
        cursor = 0
        for stop in [
            *posting_offsets.searchsorted(
                np.multiply(_PRUNING_CHECKPOINTS, posting_offsets[-1])
            ),
            len(order),
        ]:
            postings = self._segments.take(order[cursor:stop])
            scores += np.bincount(
                postings.values,
                impacts[order[cursor:stop]].repeat(postings.lengths),
                num_rows,
            )
            components_read += np.bincount(postings.values, minlength=num_rows)
            cursor = stop
            next_impact = abs(impacts[order[cursor]]) if cursor < len(order) else 0.0
            threshold = (
                self._vectors[np.argpartition(scores, num_rows - k)[num_rows - k :]]
                @ query
            ).min()
            candidates = np.flatnonzero(
                scores
                + (np.count_nonzero(query) - components_read) * next_impact
                + error_bound
                >= threshold
            )
            if len(candidates) <= k + _RESCORE_FRACTION * num_rows:
                break
        return candidates, int(posting_offsets[cursor])
