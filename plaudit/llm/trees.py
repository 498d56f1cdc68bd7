"""Ensembles of complete binary trees stored as arrays: one row per tree, one column per node.

The root is node 1, and the children of node ``n`` are ``2n`` and ``2n + 1``.
"""

from __future__ import annotations

import numpy as np


def predict_leaf_values(
    samples: np.ndarray,
    split_features: np.ndarray,
    thresholds: np.ndarray,
    leaf_values: np.ndarray,
) -> np.ndarray:
    """Return the leaf value for each sample and tree, branching right when a threshold is exceeded."""
    num_trees, num_leaves = leaf_values.shape
    tree = np.arange(num_trees)
    node = np.ones((len(samples), num_trees), np.int64)
    for _ in range(num_leaves.bit_length() - 1):
        values = np.take_along_axis(samples, split_features[tree, node], axis=1)
        node = 2 * node + (values > thresholds[tree, node])
    return leaf_values[tree, node - num_leaves]
