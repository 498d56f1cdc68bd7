"""Streaming queries over scored reviews and alerts, for running consumer stages independently.

A scored review stream must deliver its micro-batches in ``seq`` order; rows with nulls are dropped.
There is no watermark, so late reviews are processed regardless of their event time.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from plaudit.drops.summaries import Summariser
from plaudit.jobs import alerting, history
from plaudit.settings import DropRule
from plaudit.sources.store import Store
from plaudit.streaming import runner


def start_ranking(
    store: Store, scorings: DataFrame, interval_seconds: float | None = None
) -> StreamingQuery:
    """For each review, append a snapshot of the product's running scores."""
    handler = partial(history.extend_ranking, store)
    return runner.start(scorings.dropna(), store, "ranking", handler, interval_seconds)


def start_rolling_averages(
    store: Store, scorings: DataFrame, interval_seconds: float | None = None
) -> StreamingQuery:
    """For each review, append the product's rolling average."""
    handler = partial(history.extend_rolling_averages, store)
    return runner.start(
        scorings.dropna(), store, "rolling_averages", handler, interval_seconds
    )


def start_lateness(
    store: Store, scorings: DataFrame, interval_seconds: float | None = None
) -> StreamingQuery:
    """Aggregate review counts and lateness by review date."""
    handler = partial(history.extend_lateness, store)
    return runner.start(scorings.dropna(), store, "lateness", handler, interval_seconds)


def start_detector(
    store: Store,
    scorings: DataFrame,
    rule: DropRule = DropRule(),
    summariser: Summariser | None = None,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Log every drop alert and keep the latest alert per product."""
    handler = partial(alerting.watch_for_drops, store, rule=rule, summariser=summariser)
    return runner.start(scorings.dropna(), store, "detector", handler, interval_seconds)


def start_clocked_detector(
    store: Store,
    scorings: DataFrame,
    rule: DropRule = DropRule(),
    interval_seconds: float = 0.5,
) -> StreamingQuery:
    """Like ``start_detector``, with a processing-time idle timeout per product and no summaries.

    Timeouts fire between micro-batches, so keep the trigger interval well below the idle timeout.
    """

    def detect_drops(batch_df: DataFrame, batch_label: str, now_micros: int) -> None:
        alerting.watch_for_drops(
            store, batch_df, batch_label, rule, now_micros=now_micros
        )

    idle_handler = partial(alerting.check_quiet_products, store, rule=rule)
    return runner.start_with_clock(
        scorings.dropna(),
        store,
        "clocked_detector",
        detect_drops,
        idle_handler,
        interval_seconds,
    )


def start_detector_with_recorded_silences(
    store: Store,
    scorings: DataFrame,
    rule: DropRule = DropRule(),
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Log every drop alert, basing idle checks on recorded arrival times, not processing time."""
    handler = partial(alerting.watch_with_recorded_silences, store, rule=rule)
    return runner.start(
        scorings.dropna(), store, "recorded_silences", handler, interval_seconds
    )


def start_alert_table(
    store: Store, events: DataFrame, interval_seconds: float | None = None
) -> StreamingQuery:
    """Update the alert table from a stream of upstream alert events."""
    handler = partial(alerting.store_alerts, store)
    return runner.start(events, store, "alerts", handler, interval_seconds)
