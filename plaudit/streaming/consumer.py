"""Streaming queries that run all or part of the consumer on the review topic."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import StreamingQuery

from plaudit import schemas
from plaudit.jobs import ingest
from plaudit.jobs.consumer import Consumer
from plaudit.sources.store import REVIEWS, REVIEW_ANALYSIS, Store
from plaudit.sources.topics import assign_arrival_offsets
from plaudit.streaming import runner


def start_consumer(
    consumer: Consumer,
    messages: DataFrame,
    replies: DataFrame | None = None,
    interval_seconds: float | None = None,
    idle_checks: bool = False,
) -> StreamingQuery:
    """Start a query that keeps all four result tables in sync.

    ``replies`` is a stream of recorded scoring replies.

    Each micro-batch becomes visible in all tables atomically, so a slow model delays all of them.
    See ``sinks`` for the alternative. A store must always be resumed in the same mode.

    With ``idle_checks``, a product's cooldown ends at the next micro-batch once it has been
    inactive for the rule's idle timeout. A heartbeat source triggers micro-batches while the topic
    is idle. That source is part of the checkpoint, so ``idle_checks`` must not change on restart.
    """
    consumer.store.set_up()

    def process_batch(
        batch_df: DataFrame, label: str, now_micros: int | None = None
    ) -> None:
        messages_df, replies_df = _split_batch(batch_df)
        consumer.process(messages_df, label, replies_df, now_micros)

    def process_idle_batch(_: str, now_micros: int) -> None:
        consumer.flush_alerts(now_micros)

    store = consumer.store
    stream = _union_streams(messages, replies)
    if idle_checks:
        return runner.start_with_clock(
            stream,
            store,
            "consumer",
            process_batch,
            process_idle_batch,
            interval_seconds,
        )
    return runner.start(stream, store, "consumer", process_batch, interval_seconds)


def start_ingest(
    store: Store,
    messages: DataFrame,
    catalogue: DataFrame,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Start a query that updates only the reviews table.

    There is no watermark, so late messages are never dropped.
    """
    store[REVIEWS].create()

    def process_batch(batch_df: DataFrame, label: str) -> None:
        ingest.store_messages(
            store,
            ingest.decode_for_storage(assign_arrival_offsets(batch_df), catalogue),
            label,
        )

    return runner.start(messages, store, "ingest", process_batch, interval_seconds)


def start_scoring(
    consumer: Consumer,
    messages: DataFrame,
    replies: DataFrame | None = None,
    interval_seconds: float | None = None,
    await_model: Callable[[], object] = lambda: None,
) -> StreamingQuery:
    """Start a query that updates only the scored log.

    ``await_model`` is called before scoring each batch and may block until the model is available.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        messages_df, replies_df = _split_batch(batch_df)
        decoded = consumer.receive(messages_df, label)
        await_model()
        consumer.score(decoded, label, replies_df)

    stream = _union_streams(messages, replies)
    return runner.start(
        stream, consumer.store, "scoring", process_batch, interval_seconds
    )


def start_analysis(
    consumer: Consumer,
    messages: DataFrame,
    replies: DataFrame | None = None,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Start a query that updates only the scored log and the analysis table."""
    store = consumer.store
    store[REVIEW_ANALYSIS].create()

    def process_batch(batch_df: DataFrame, label: str) -> None:
        messages_df, replies_df = _split_batch(batch_df)
        decoded = consumer.receive(messages_df, label)
        ingest.quarantine_messages(store, decoded, label)
        consumer.score(decoded, label, replies_df)
        consumer.flush_analysis()

    return runner.start(
        _union_streams(messages, replies),
        store,
        "analysis",
        process_batch,
        interval_seconds,
    )


def _union_streams(stream: DataFrame, other: DataFrame | None) -> DataFrame:
    """Union the streams so that a single query checkpoint tracks the offsets of all sources."""
    return (
        stream if other is None else stream.unionByName(other, allowMissingColumns=True)
    )


def _split_batch(batch_df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    messages_df = assign_arrival_offsets(batch_df.filter(isnotnull("msg_offset")))
    messages_df = messages_df.select(*schemas.REVIEW_MESSAGES.names)
    if "call_id" not in batch_df.columns:
        return messages_df, None
    return messages_df, batch_df.filter(isnotnull("call_id")).select(
        *schemas.SCORING_REPLIES.names
    )
