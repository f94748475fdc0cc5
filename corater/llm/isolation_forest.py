"""Isolation forests (Liu, Ting and Zhou, ICDM 2008): outliers are isolated by fewer random splits than inliers.

Each split samples a feature with probability proportional to its range (Guha et al., ICML 2016), so that a tiny
deviation in a near-constant feature does not isolate a point. Features should therefore be on the same scale.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees, stored one per array row. The root is 1, and node ``i`` has children ``2i`` and ``2i + 1``.

    A point goes right if its feature value is at or above the node's threshold. Below a leaf, every point goes left
    until it reaches the last level, which stores the path lengths.
    """

    features: np.ndarray
    thresholds: np.ndarray
    path_lengths: np.ndarray
    usual_length: float

    @classmethod
    def grow(
        cls, points: np.ndarray, n_trees: int, points_per_tree: int, seed: int
    ) -> "IsolationForest":
        """Fit each tree on its own random subsample, limiting its depth to that of a balanced tree."""
        rng = np.random.default_rng(seed)
        sample_size = min(points_per_tree, len(points))
        n_leaves = 2 ** max(1, sample_size - 1).bit_length()
        shape = n_trees, n_leaves
        forest = cls(
            np.zeros(shape, np.intp),
            np.full(shape, np.inf),
            np.zeros(shape),
            expected_path_length(sample_size),
        )
        for tree in range(n_trees):
            forest._split(
                tree,
                1,
                points[rng.choice(len(points), sample_size, replace=False)],
                rng,
            )
        return forest

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1, about 0.5 or less for inliers. Always 0.5 if fit on under two points."""
        if not self.usual_length:
            return np.full(len(points), 0.5)
        n_trees, n_leaves = self.features.shape
        row_indices = np.arange(len(points))
        total_path_length = np.zeros(len(points))
        for features, thresholds, path_lengths in zip(
            self.features, self.thresholds, self.path_lengths, strict=True
        ):
            node = np.ones(len(points), np.intp)
            for _ in range(n_leaves.bit_length() - 1):
                node = 2 * node + (
                    points[row_indices, features[node]] >= thresholds[node]
                )
            total_path_length += path_lengths[node - n_leaves]
        return 2 ** (-total_path_length / n_trees / self.usual_length)

    def _split(
        self, tree: int, node: int, points: np.ndarray, rng: np.random.Generator
    ) -> None:
        n_leaves = self.features.shape[1]
        depth = node.bit_length() - 1
        ranges = np.ptp(points, axis=0) if len(points) else np.zeros(1)
        if node >= n_leaves or not ranges.any():
            leaf = node << (n_leaves.bit_length() - 1 - depth)
            self.path_lengths[tree, leaf - n_leaves] = depth + expected_path_length(
                len(points)
            )
            return
        feature = self.features[tree, node] = rng.choice(
            len(ranges), p=ranges / ranges.sum()
        )
        values = points[:, feature]
        threshold = self.thresholds[tree, node] = rng.uniform(
            values.min(), values.max()
        )
        self._split(tree, 2 * node, points[values < threshold], rng)
        self._split(tree, 2 * node + 1, points[values >= threshold], rng)


def expected_path_length(n_points: int) -> float:
    """Return the mean leaf depth of a random binary tree with ``n_points`` leaves."""
    return float(2 * np.sum(1 / np.arange(2, n_points + 1)))
