"""Isolation forest (Liu, Ting and Zhou): points isolated by few random splits are anomalies."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from plaudit.llm.trees import predict_leaf_values


class IsolationForest(NamedTuple):
    """Array-backed isolation trees. Unsplit nodes route all points left down to the last level."""

    feature: np.ndarray
    cut: np.ndarray
    path_length: np.ndarray
    usual_length: float

    @classmethod
    def fit(
        cls, points: np.ndarray, trees: int, tree_points: int, seed: int
    ) -> IsolationForest:
        rng = np.random.default_rng(seed)
        tree_points = min(tree_points, len(points))
        max_depth = math.ceil(math.log2(max(tree_points, 2)))
        shape = (trees, 2**max_depth)
        forest = cls(
            np.zeros(shape, np.int16),
            np.full(shape, np.inf),
            np.zeros(shape),
            max(_mean_path_length(tree_points), 1.0),
        )
        for tree in range(trees):
            stack = [
                (1, 0, points[rng.choice(len(points), tree_points, replace=False)])
            ]
            while stack:
                node, depth, node_points = stack.pop()
                splittable_features = np.flatnonzero(
                    (node_points != node_points[:1]).any(axis=0)
                )
                if depth == max_depth or not len(splittable_features):
                    leaf = (node << max_depth - depth) - 2**max_depth
                    forest.path_length[tree, leaf] = depth + _mean_path_length(
                        len(node_points)
                    )
                    continue
                feature = splittable_features[rng.integers(len(splittable_features))]
                values = node_points[:, feature]
                threshold = rng.uniform(values.min(), values.max())
                forest.feature[tree, node], forest.cut[tree, node] = feature, threshold
                stack.append((2 * node, depth + 1, node_points[values <= threshold]))
                stack.append((2 * node + 1, depth + 1, node_points[values > threshold]))
        return forest

    def anomaly(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1: about 0.5 or less for inliers, near 1 for outliers."""
        path_lengths = predict_leaf_values(
            points, self.feature, self.cut, self.path_length
        )
        return 2.0 ** (-path_lengths.mean(axis=1) / self.usual_length)


def _mean_path_length(num_points: int) -> float:
    """Return the expected number of splits needed to isolate one of ``num_points`` points."""
    if num_points <= 2:
        return max(num_points - 1.0, 0.0)
    return (
        2 * (math.log(num_points - 1) + np.euler_gamma)
        - 2 * (num_points - 1) / num_points
    )
