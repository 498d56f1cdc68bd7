"""Run the consumer as five streaming queries, so no sink blocks on another or on the model.

One query ingests raw reviews and another scores them; each tracks its own topic offsets. The
analysis, ranking and alert queries read the scored log, each with its own trigger interval.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from plaudit.jobs.consumer import Consumer
from plaudit.settings import Flushing
from plaudit.streaming import runner
from plaudit.streaming.consumer import start_ingest, start_scoring

_POLL_SECONDS = 0.2


class Sinks(NamedTuple):
    """The consumer's active streaming queries."""

    reviews: StreamingQuery
    scoring: StreamingQuery
    analysis: StreamingQuery
    ranking: StreamingQuery
    alerts: StreamingQuery

    def catch_up(self) -> None:
        """Block until all available input has been written to all four tables."""
        self.reviews.processAllAvailable()
        self.scoring.processAllAvailable()
        scored_at = datetime.now(UTC)
        for downstream_query in (self.analysis, self.ranking, self.alerts):
            runner.await_batch(downstream_query, scored_at)

    def await_any(self) -> None:
        """Block until any query terminates, raising its exception if it failed."""
        while not any(query.awaitTermination(_POLL_SECONDS) for query in self):
            continue


@contextmanager
def running(
    consumer: Consumer,
    messages: DataFrame,
    replies: DataFrame | None = None,
    flushing: Flushing = Flushing(),
    idle_checks: bool = True,
    await_model: Callable[[], object] = lambda: None,
) -> Iterator[Sinks]:
    """Start the five queries, or resume them from the store's checkpoints, and stop them on exit.

    Idle checks run on each alert table flush (every second by default), independently of the
    scoring query. ``replies`` and ``await_model`` are passed to ``start_scoring``.
    """
    store = consumer.store
    store.set_up()

    def flush_alerts() -> None:
        consumer.flush_alerts(_now_micros() if idle_checks else None)

    with ExitStack() as stack:

        def stop_on_exit(query: StreamingQuery) -> StreamingQuery:
            stack.callback(query.stop)
            return query

        def start_sink(
            name: str, flush: Callable[[], None], seconds: float
        ) -> StreamingQuery:
            return stop_on_exit(
                runner.start_periodic_query(store, f"{name}_sink", flush, seconds)
            )

        yield Sinks(
            stop_on_exit(
                start_ingest(
                    store, messages, consumer.catalogue, flushing.reviews_seconds
                )
            ),
            stop_on_exit(
                start_scoring(
                    consumer, messages, replies, flushing.scoring_seconds, await_model
                )
            ),
            start_sink("analysis", consumer.flush_analysis, flushing.analysis_seconds),
            start_sink("ranking", consumer.flush_ranking, flushing.ranking_seconds),
            start_sink("alerts", flush_alerts, flushing.alerts_seconds),
        )


def run_once(consumer: Consumer, messages: DataFrame) -> None:
    """Process the topic's available messages and stop, sharing offsets with ``running``."""
    consumer.store.set_up()
    start_ingest(consumer.store, messages, consumer.catalogue).awaitTermination()
    start_scoring(consumer, messages).awaitTermination()
    consumer.flush(_now_micros())


def _now_micros() -> int:
    return time.time_ns() // 1_000
