"""Row-by-row reference implementation of the drop rule in exact fractions, to test the detector."""

from __future__ import annotations

import math
from fractions import Fraction

from plaudit.settings import DropRule


def compute_reference_alerts(
    reviews: list[tuple[int, int, bool]], rule: DropRule
) -> list[tuple[int, float, bool]]:
    """Return (index, drop_pct, idle) alerts for (score, weight in cents, precedes idle gap) reviews."""
    baseline = reviews[: rule.baseline_size]
    alerts = []
    cooldown = 0

    def weighted_mean(rows: list) -> float | None:
        total_weight = sum(row[1] for row in rows)
        return (
            float(Fraction(sum(row[0] * row[1] for row in rows), total_weight))
            if total_weight
            else None
        )

    def evaluate_window(index: int, idle: bool) -> int:
        baseline_mean = weighted_mean(baseline)
        window_mean = weighted_mean(reviews[index + 1 - rule.window_size : index + 1])
        if baseline_mean and window_mean is not None:
            drop_pct = (
                math.floor(
                    (baseline_mean - window_mean) / baseline_mean * 100 * 100 + 0.5
                )
                / 100
            )
            if drop_pct >= rule.threshold_pct:
                alerts.append((index, drop_pct, idle))
                return rule.window_size
        baseline.append(reviews[index])
        return 0

    for index in range(rule.first_check - 1, len(reviews)):
        cooldown = cooldown - 1 if cooldown else evaluate_window(index, idle=False)
        if cooldown and reviews[index][2]:
            cooldown = evaluate_window(index, idle=True)
    return alerts
