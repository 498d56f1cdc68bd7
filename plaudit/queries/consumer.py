"""Jobs that run the consumer pipeline on the archive, from raw messages to result tables.

Streaming jobs replay the archive in ``pieces`` chunks, restarting from the checkpoint between
chunks. ``settings`` holds the ``batching``, ``credibility`` and ``rule`` arguments of ``Consumer``.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Sequence
from concurrent.futures import Future
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from plaudit.drops.summaries import ModelSummaries, RecordedSummaries
from plaudit.jobs import analysis, overview
from plaudit.jobs.consumer import Consumer
from plaudit.jobs.dashboards import Tables
from plaudit.models import offline
from plaudit.models.inference import Model
from plaudit.plans.shared_storage import materialised
from plaudit.settings import Flushing
from plaudit.sources.archive import compute_load_label, load
from plaudit.sources.store import REVIEW_ANALYSIS, Store
from plaudit.streaming import sinks
from plaudit.streaming.consumer import start_analysis, start_consumer
from plaudit.streaming.replay import (
    DEFAULT_NUM_CHUNKS,
    Feed,
    create_consumer_feeds,
    replay_feeds,
)

_MESSAGES = ("review_messages", "products")
_RECORDED = (*_MESSAGES, "scoring_replies")

# Flush immediately, since a replay does not need to wait for incoming data.
_WITHOUT_PAUSES = Flushing(0, 0, 0, 0, 0)


def end_to_end_stream(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pieces: int = DEFAULT_NUM_CHUNKS,
    **settings: Any,
) -> DataFrame:
    """Stream messages and recorded replies through the full consumer; return per-product stats."""
    consumer = _build_replay_consumer(spark, folder, output, **settings)
    _replay_with_replies(consumer, folder, pieces, start_consumer)
    return overview.compute_product_stats(Tables.of(consumer.store))


def end_to_end_backfill(
    spark: SparkSession, folder: str, output: str | None = None, **settings: Any
) -> DataFrame:
    """Backfill the four result tables in one batch; rank products by credibility-weighted score."""
    consumer = _build_replay_consumer(spark, folder, output, **settings)
    _backfill(consumer, folder)
    return overview.compute_standings(consumer.store)


def independent_sinks(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pieces: int = DEFAULT_NUM_CHUNKS,
    flushing: Flushing = _WITHOUT_PAUSES,
    **settings: Any,
) -> DataFrame:
    """Simulate a model outage and report the backlog while scoring is blocked and after recovery.

    Each table is written by its own streaming query. Recorded model replies are withheld until all
    messages have been stored, so only the review table has rows in the ``stalled`` phase.
    """
    consumer = _build_replay_consumer(spark, folder, output, **settings)
    model_available = Future()
    message_feed, reply_feed = _build_feeds(consumer, folder, pieces, sinks.running)

    def snapshot_backlog(phase: str) -> DataFrame:
        backlog_df = overview.compute_backlog(Tables.of(consumer.store))
        return materialised(backlog_df.select(lit(phase).alias("phase"), "*"))

    options = {
        "flushing": flushing,
        "idle_checks": False,
        "await_model": model_available.result,
    }
    with sinks.running(
        consumer, message_feed.stream, reply_feed.stream, **options
    ) as queries:
        try:
            for chunk_index in range(pieces):
                message_feed.release(chunk_index)
                queries.reviews.processAllAvailable()
            stalled_df = snapshot_backlog("stalled")
            for chunk_index in range(pieces):
                reply_feed.release(chunk_index)
            model_available.set_result(None)
        finally:
            model_available.cancel()
        queries.catch_up()
        return stalled_df.union(snapshot_backlog("caught_up"))


def stream_analysis(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pieces: int = DEFAULT_NUM_CHUNKS,
    **settings: Any,
) -> DataFrame:
    """Batch incoming reviews, join them to model replies and update the analysis table."""
    consumer = Consumer(
        Store(spark, output), load(spark, folder, "products"), **settings
    )
    _replay_with_replies(consumer, folder, pieces, start_analysis)
    return consumer.store[REVIEW_ANALYSIS].read()


def live_model_stream(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pieces: int = DEFAULT_NUM_CHUNKS,
    model: Model = offline.SCORING_MODEL,
    summary_model: Model = offline.SUMMARY_MODEL,
    **settings: Any,
) -> DataFrame:
    """Run the full consumer with live model inference, using offline stub models by default."""
    store = Store(spark, output)
    catalogue_df = load(spark, folder, "products")
    consumer = Consumer(
        store, catalogue_df, model, ModelSummaries(summary_model), **settings
    )
    messages_df = load(spark, folder, "review_messages")
    run_label = _build_run_label(
        consumer, folder, _MESSAGES, pieces, model.identity, summary_model.identity
    )
    feed = Feed.in_order(
        store, "review_messages", run_label, messages_df, "msg_offset", pieces
    )
    replay_feeds([feed], pieces, lambda: start_consumer(consumer, feed.stream))
    return overview.compute_product_stats(Tables.of(store))


def rescore_unscored(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    model: Model = offline.SCORING_MODEL,
) -> DataFrame:
    """Run a backfill, then retry unscored reviews with ``model`` (an offline stub by default).

    Returns each previously unscored review with its failure ``reason`` and a ``rescored`` flag.
    """
    consumer = _build_replay_consumer(spark, folder, output)
    _backfill(consumer, folder)
    run_label = _build_run_label(consumer, folder, _RECORDED, model.identity)
    dataclasses.replace(consumer, model=model).retry(run_label)
    unscored_df = analysis.retry_queue(consumer.store, before=run_label)
    still_unscored_df = analysis.retry_queue(consumer.store).select(
        "msg_offset", lit(False).alias("rescored")
    )
    outcomes_df = unscored_df.join(still_unscored_df, "msg_offset", "left").fillna(
        True, "rescored"
    )
    return outcomes_df.select(
        "msg_offset", "window_start", "review_id", "reason", "rescored"
    )


def recovered_standings(
    spark: SparkSession, folder: str, output: str | None = None, **settings: Any
) -> DataFrame:
    """Run a backfill, then recover unscored reviews using the recorded retry replies.

    Recovered reviews are applied to analysis, ranking and alerts last, in retry reply order.
    Returns the ``end_to_end_backfill`` standings with a ``recovered`` review count per product.
    """
    consumer = _build_replay_consumer(spark, folder, output, **settings)
    _backfill(consumer, folder)
    run_label = _build_run_label(consumer, folder, [*_RECORDED, "retry_replies"])
    scored_df = consumer.retry(run_label, load(spark, folder, "retry_replies"))
    recovered_counts_df = scored_df.groupBy("product").agg(
        count("*").alias("recovered")
    )
    standings_df = overview.compute_standings(consumer.store)
    return standings_df.join(recovered_counts_df, "product", "left").fillna(
        0, "recovered"
    )


def _build_replay_consumer(
    spark: SparkSession, folder: str, output: str | None, **settings: Any
) -> Consumer:
    summariser = RecordedSummaries(load(spark, folder, "summary_replies"))
    catalogue_df = load(spark, folder, "products")
    return Consumer(
        Store(spark, output), catalogue_df, summariser=summariser, **settings
    )


def _load_messages_and_replies(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, folder, "review_messages"), load(
        spark, folder, "scoring_replies"
    )


def _build_run_label(
    consumer: Consumer, folder: str, tables: Sequence[str], *extra_parts: object
) -> str:
    if isinstance(consumer.summariser, RecordedSummaries):
        tables = [*tables, "summary_replies"]
    settings = consumer.batching, consumer.credibility, consumer.rule
    return compute_load_label(
        consumer.store.spark, folder, tables, *settings, *extra_parts
    )


def _backfill(consumer: Consumer, folder: str) -> None:
    messages_df, replies_df = _load_messages_and_replies(consumer.store.spark, folder)
    consumer.backfill(
        messages_df, replies_df, _build_run_label(consumer, folder, _RECORDED)
    )


def _build_feeds(
    consumer: Consumer, folder: str, pieces: int, job: Callable
) -> tuple[Feed, Feed]:
    messages_df, replies_df = _load_messages_and_replies(consumer.store.spark, folder)
    run_label = _build_run_label(consumer, folder, _RECORDED, pieces, job.__name__)
    return create_consumer_feeds(
        consumer.store, run_label, messages_df, replies_df, pieces, consumer.batching
    )


def _replay_with_replies(
    consumer: Consumer, folder: str, pieces: int, start: Callable[..., StreamingQuery]
) -> None:
    feeds = _build_feeds(consumer, folder, pieces, start)
    replay_feeds(
        feeds, pieces, lambda: start(consumer, *(feed.stream for feed in feeds))
    )
