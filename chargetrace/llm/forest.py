"""Union-find on NumPy arrays, used to reduce the edges found by a task to a spanning forest."""

import numpy as np


class UnionFind:
    """Disjoint sets over ``range(count)``, each rooted at its smallest member."""

    def __init__(self, count: int) -> None:
        self._parents = np.arange(count)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        """Find the root of each node, using path halving."""
        parents = self._parents
        while not np.array_equal(grandparents := parents[parents[nodes]], nodes):
            parents[nodes] = grandparents
            nodes = grandparents
        return nodes

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for every ``i``."""
        while len(left):
            left, right = self.roots(left), self.roots(right)
            roots_differ = left != right
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all non-root nodes and their roots as parallel arrays."""
        non_roots = np.flatnonzero(self._parents != np.arange(len(self._parents)))
        return non_roots, self.roots(non_roots)
