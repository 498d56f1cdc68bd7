"""Gradient-boosted trees for binary classification, with isotonic calibration of their margins."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from plaudit.llm.batches import logistic
from plaudit.llm.trees import predict_leaf_values

_BINS = 64


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters. A split needs a gain above ``min_gain``, which label noise rarely gives."""

    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.2
    leaf_penalty: float = 1.0
    min_gain: float = 10.0
    calibration_folds: int = 4


class BoostedTrees(NamedTuple):
    base: float
    feature: np.ndarray
    cut: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, samples: np.ndarray, labels: np.ndarray, config: BoostingConfig
    ) -> BoostedTrees:
        """Fit by Newton steps on the logistic loss, growing trees level-wise from histograms."""
        edges = np.array([_compute_bin_edges(values) for values in samples.T])
        bins = np.column_stack(
            [
                col_edges.searchsorted(values)
                for col_edges, values in zip(edges, samples.T)
            ]
        )
        base_margin = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        shape = (config.trees, 2**config.depth)
        model = cls(
            base_margin,
            np.zeros(shape, np.int64),
            np.full(shape, np.inf),
            np.zeros(shape),
        )

        margins = np.full(len(labels), base_margin)
        rows = np.arange(len(labels))
        for features, thresholds, leaves in zip(model.feature, model.cut, model.leaves):
            probabilities = logistic(margins)
            grad_stats = (labels - probabilities, probabilities * (1 - probabilities))
            node_ids = np.zeros(len(labels), np.int64)
            for width in (2**level for level in range(config.depth)):
                split_features, split_bins = _find_best_splits(
                    bins, node_ids, width, grad_stats, config
                )
                features[width : 2 * width], thresholds[width : 2 * width] = (
                    split_features,
                    edges[split_features, split_bins],
                )
                node_ids = 2 * node_ids + (
                    bins[rows, split_features[node_ids]] > split_bins[node_ids]
                )
            residual_sum, hessian_sum = (
                np.bincount(node_ids, stat, len(leaves)) for stat in grad_stats
            )
            leaves[:] = (
                config.learning_rate
                * residual_sum
                / (hessian_sum + config.leaf_penalty)
            )
            margins += leaves[node_ids]
        return model

    def margins(self, samples: np.ndarray) -> np.ndarray:
        return self.base + predict_leaf_values(
            samples, self.feature, self.cut, self.leaves
        ).sum(axis=1)


class IsotonicRegression(NamedTuple):
    """A non-decreasing least-squares fit to the labels, linearly interpolated between steps."""

    knots: np.ndarray
    levels: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> IsotonicRegression:
        """Fit with the pool adjacent violators algorithm. With no labels, the model predicts 0."""
        values, group_ids, sizes = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        blocks: list[tuple[float, float, float, int]] = []
        for value, positives, size in zip(
            values, np.bincount(group_ids, labels), sizes
        ):
            start = value
            while blocks and blocks[-1][2] * size >= positives * blocks[-1][3]:
                start, _, prev_positives, prev_size = blocks.pop()
                positives = positives + prev_positives
                size = size + prev_size
            blocks.append((start, value, positives, size))
        table = np.array(blocks or [(0, 0, 0, 1)], float)
        return cls(table[:, :2].ravel(), np.repeat(table[:, 2] / table[:, 3], 2))

    def at(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.knots, self.levels)


class CalibratedTrees(NamedTuple):
    trees: BoostedTrees
    calibration: IsotonicRegression

    @classmethod
    def fit(
        cls, samples: np.ndarray, labels: np.ndarray, config: BoostingConfig
    ) -> CalibratedTrees:
        """Fit the trees on all samples and the calibration on out-of-fold margins."""
        fold_ids = np.empty(len(labels), np.int64)
        fold_ids[labels.argsort(kind="stable")] = (
            np.arange(len(labels)) % config.calibration_folds
        )
        margins = np.zeros(len(labels))
        for held_out in (fold_ids == fold for fold in np.unique(fold_ids)):
            trees = BoostedTrees.fit(samples[~held_out], labels[~held_out], config)
            margins[held_out] = trees.margins(samples[held_out])
        return cls(
            BoostedTrees.fit(samples, labels, config),
            IsotonicRegression.fit(margins, labels),
        )

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        return self.calibration.at(self.trees.margins(samples))


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return each bin's upper edge, midway between two observed values. The last is infinite."""
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) >= _BINS:
        midpoints = midpoints[np.arange(_BINS - 1) * len(midpoints) // (_BINS - 1)]
    return np.append(midpoints, np.full(_BINS - len(midpoints), np.inf))


def _find_best_splits(
    bins: np.ndarray,
    node_ids: np.ndarray,
    num_nodes: int,
    grad_stats: tuple,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature and the left child's last bin for each node in a level."""
    num_features = bins.shape[1]
    penalty = config.leaf_penalty
    hist_indices = (
        (node_ids[:, None] * num_features + np.arange(num_features)) * _BINS + bins
    ).ravel()
    left_residual, left_hessian = (
        np.bincount(
            hist_indices,
            np.repeat(stat, num_features),
            num_nodes * num_features * _BINS,
        )
        .reshape(num_nodes, num_features, _BINS)
        .cumsum(axis=2)
        for stat in grad_stats
    )
    right_residual = left_residual[..., -1:] - left_residual
    right_hessian = left_hessian[..., -1:] - left_hessian
    gain = left_residual**2 / (left_hessian + penalty) + right_residual**2 / (
        right_hessian + penalty
    )
    gain[..., :-1] -= config.min_gain
    return np.divmod(gain.reshape(num_nodes, -1).argmax(axis=1), _BINS)
