"""Apply the drop rule to a bounded segment of one product's reviews.

A check compares the weighted mean of the latest window with the baseline. If it finds no drop, the
checked review is added to the baseline; otherwise it raises an alert and a cooldown skips the next
window of reviews. The baseline therefore depends on earlier alerts, which a window function cannot
express. Only that decision runs in a loop; window means and all reported values are vectorised.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from typing import NamedTuple

import numpy as np

from plaudit.settings import DropRule


class State(NamedTuple):
    """Per-product detector state, excluding the reviews in the trailing window."""

    reviews: int = 0
    baseline_reviews: int = 0
    baseline_points: int = 0
    baseline_cents: int = 0
    cooldown: int = 0
    alerts: int = 0


class Alert(NamedTuple):
    row: int
    baseline: float
    idle: bool


def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide element-wise. A zero denominator yields NaN, so threshold comparisons are false."""
    return numerator / np.where(denominator == 0, np.nan, denominator)


def drop_percentage(baseline: np.ndarray, current: np.ndarray) -> np.ndarray:
    """Return the percentage drop from baseline to current (two decimals), or NaN if undefined."""
    return (
        np.floor(safe_divide(baseline - current, baseline) * 100.0 * 100.0 + 0.5)
        / 100.0
    )


class ReviewSegment:
    """A segment of consecutive reviews. Rows ``start:stop`` are scanned; the rest provide context.

    ``idle_mask`` marks the rows followed by a gap long enough to trigger an idle check.
    """

    def __init__(
        self,
        rule: DropRule,
        points: np.ndarray,
        cents: np.ndarray,
        idle_mask: np.ndarray,
        start: int,
        stop: int,
    ) -> None:
        self.rule = rule
        self.points = points
        self.cents = cents
        self.start = start
        self.stop = stop
        self.silences = np.flatnonzero(idle_mask[:stop]).tolist()
        self.window_means = safe_divide(
            self._window_sums(points), self._window_sums(cents)
        )

    @property
    def ends_in_silence(self) -> bool:
        return self.silences[-1:] == [self.stop - 1]

    def _window_sums(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumsum(np.pad(values, (self.rule.window_size, 0)))
        return prefix_sums[self.rule.window_size :] - prefix_sums[: len(values)]


class Scan:
    """A segment's scan result: ``alerts``, rows added to the baseline and the ``exit`` state."""

    def __init__(
        self, segment: ReviewSegment, entry_state: State, threshold: float
    ) -> None:
        self.stretch = segment
        self.entry = entry_state
        self.threshold = threshold
        self.alerts, self.absorbed, next_check = _apply_drop_rule(
            segment, entry_state, threshold
        )
        review_count = entry_state.reviews + segment.stop - segment.start
        self.exit = State(
            reviews=review_count,
            baseline_reviews=entry_state.baseline_reviews + int(self.absorbed.sum()),
            baseline_points=entry_state.baseline_points
            + int(segment.points[self.absorbed].sum()),
            baseline_cents=entry_state.baseline_cents
            + int(segment.cents[self.absorbed].sum()),
            cooldown=(
                next_check - segment.stop
                if review_count >= segment.rule.first_check
                else 0
            ),
            alerts=entry_state.alerts + len(self.alerts),
        )

    def baselines(self) -> np.ndarray:
        """Return the baseline before each row, followed by the baseline after the last row."""
        points = np.concatenate(
            ([self.entry.baseline_points], self.stretch.points * self.absorbed)
        )
        cents = np.concatenate(
            ([self.entry.baseline_cents], self.stretch.cents * self.absorbed)
        )
        return safe_divide(np.cumsum(points), np.cumsum(cents))

    def drops(self) -> np.ndarray:
        """Return the percentage drop at each row, whether or not the row was checked."""
        return drop_percentage(self.baselines()[:-1], self.stretch.window_means)


def _threshold_to_hundredths(threshold: float) -> float:
    """Return the smallest drop, in whole hundredths of a percent, that meets the threshold."""
    lower_bound = math.floor(threshold * 100) - 1
    return float(
        next(n for n in range(lower_bound, lower_bound + 4) if n / 100 >= threshold)
    )


def _apply_drop_rule(
    segment: ReviewSegment, entry_state: State, threshold: float
) -> tuple[list[Alert], np.ndarray, int]:
    """Return the alerts, a mask of rows added to the baseline, and the next row to check."""
    rule = segment.rule
    start = segment.start
    stop = segment.stop
    row_points = segment.points.tolist()
    row_cents = segment.cents.tolist()
    means = segment.window_means.tolist()
    idle_rows = [*segment.silences, math.inf]
    threshold_hundredths = _threshold_to_hundredths(threshold)

    def find_next_check(from_row: int, cooldown_end: int) -> tuple[int, bool]:
        """Return ``(row, idle)`` for the next idle gap within the cooldown, else the row after it ends."""
        idle_row = idle_rows[bisect_left(idle_rows, from_row)]
        return (
            (idle_row, True) if idle_row < cooldown_end else (cooldown_end + 1, False)
        )

    in_baseline = bytearray(len(means))
    warmup = slice(
        start, min(stop, start + max(0, rule.baseline_size - entry_state.reviews))
    )
    in_baseline[warmup] = [1] * (warmup.stop - warmup.start)
    points = entry_state.baseline_points + sum(row_points[warmup])
    cents = entry_state.baseline_cents + sum(row_cents[warmup])

    alerts = []
    row = start + max(0, rule.first_check - 1 - entry_state.reviews)
    idle = False
    if entry_state.cooldown:
        row, idle = find_next_check(start - 1, start - 1 + entry_state.cooldown)
    while row < stop:
        baseline = points / cents if cents else 0.0
        if (
            baseline
            and (baseline - means[row]) / baseline * 100.0 * 100.0 + 0.5
            >= threshold_hundredths
        ):
            alerts.append(Alert(row, baseline, idle))
            row, idle = find_next_check(row + idle, row + rule.window_size)
        else:
            in_baseline[row] = 1
            points += row_points[row]
            cents += row_cents[row]
            row, idle = row + 1, False
    return alerts, np.frombuffer(in_baseline, dtype=bool), row
