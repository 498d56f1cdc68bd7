"""Linear support vector machines (SVMs) and one-vs-one multiclass classification.

The solver follows Hsieh et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM",
with the squared hinge loss.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from plaudit.llm.batches import logistic

_MAX_EPOCHS = 20
_TOLERANCE = 0.05

# A point exactly on an SVM's margin gets a confidence of 0.98.
_CONFIDENCE_SLOPE = 4.0

SparseRow = tuple[np.ndarray, np.ndarray]


def fit_svm(
    rows: Sequence[SparseRow], labels: Sequence[int], num_features: int, cost: float
) -> np.ndarray:
    """Fit a linear SVM to sparse (columns, values) rows labelled +1 or -1; return its weights."""
    weights = np.zeros(num_features, np.float32)
    duals = [0.0] * len(rows)
    regularisation = 0.5 / cost
    hessian_diag = [float(values @ values) + regularisation for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(rows)).tolist():
            columns, values = rows[i]
            gradient = (
                labels[i] * float(weights.take(columns) @ values)
                - 1
                + regularisation * duals[i]
            )
            if step := max(-duals[i], -gradient / hessian_diag[i]):
                duals[i] += step
                weights[columns] += step * labels[i] * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights


class OneVsOneClassifier(NamedTuple):
    """One SVM per pair of classes in ``entrants``, in ``itertools.combinations`` order."""

    entrants: list[str]
    weights: np.ndarray

    def winners(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most votes and its lowest pairwise confidence for each point.

        That confidence also breaks ties. With only one class, the confidence is 1.
        """
        num_classes = len(self.entrants)
        first, second = np.triu_indices(num_classes, 1)
        margins = np.full((len(points), num_classes, num_classes), np.inf)
        margins[:, first, second] = points @ self.weights.T
        margins[:, second, first] = -margins[:, first, second]
        confidence = logistic(_CONFIDENCE_SLOPE * margins.min(axis=2))
        best_class = ((margins > 0).sum(axis=2) + confidence).argmax(axis=1)
        return (
            np.array(self.entrants, object)[best_class],
            confidence[np.arange(len(points)), best_class],
        )
