"""Standalone streaming jobs, each run against a replay of the archive.

The replay is split into ``pieces`` chunks, and the query is stopped and resumed from its checkpoint
between chunks. Each function returns the job's final stored output.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plaudit.drops.detector import ALERT_COLUMNS, END_OF_TIME
from plaudit.drops.summaries import RecordedSummaries
from plaudit.jobs import alerting, history
from plaudit.operators import messages, trends
from plaudit.queries.inputs import build_review_store
from plaudit.settings import DropRule
from plaudit.sources.archive import (
    ARCHIVE_TABLES,
    compute_load_label,
    load,
    load_scored_log,
)
from plaudit.sources.store import PRODUCT_ALERTS, PRODUCT_RANKING, REVIEWS, Store
from plaudit.streaming import counters, runner, scored
from plaudit.streaming.consumer import start_ingest
from plaudit.streaming.replay import DEFAULT_NUM_CHUNKS, Feed, replay_feeds

QueryStarter = Callable[[Store, DataFrame], StreamingQuery]


def stream_ingest(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pieces: int = DEFAULT_NUM_CHUNKS,
) -> DataFrame:
    """Upsert the message stream into the review table, keeping the latest arrival per review id."""
    products_df = load(spark, folder, "products")

    def start_ingest_query(store: Store, raw_df: DataFrame) -> StreamingQuery:
        return start_ingest(
            build_review_store(spark, folder, store.folder), raw_df, products_df
        )

    store = Store(spark, output)
    _replay_messages(store, folder, pieces, start_ingest_query)
    return store[REVIEWS].read()


def tumbling_batches(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pieces: int = DEFAULT_NUM_CHUNKS,
) -> DataFrame:
    """Group the message stream into tumbling-window scoring batches and return their sizes."""
    store = Store(spark, output)
    _replay_reviews(store, folder, pieces, counters.start_batch_sizes)
    return counters.batch_sizes(store)


def stream_sentiment_breakdown(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pieces: int = DEFAULT_NUM_CHUNKS,
) -> DataFrame:
    """Maintain sentiment label counts per product, counting only each review's latest version."""
    store = Store(spark, output)
    _replay_reviews(store, folder, pieces, counters.start_label_counts)
    return counters.label_counts(store)


def stream_ranking(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pieces: int = DEFAULT_NUM_CHUNKS,
) -> DataFrame:
    """Append one snapshot per review of its product's running unweighted and weighted scores."""
    store = Store(spark, output)
    _replay_scores(store, folder, pieces, scored.start_ranking)
    return store[PRODUCT_RANKING].read()


def stream_leaderboard(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pieces: int = DEFAULT_NUM_CHUNKS,
) -> DataFrame:
    """Maintain each product's current totals and rank, without per-review snapshots."""
    store = Store(spark, output)
    _replay_scores(store, folder, pieces, counters.start_leaderboard)
    return counters.leaderboard(store)


def stream_rolling_average(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pieces: int = DEFAULT_NUM_CHUNKS,
) -> DataFrame:
    """Emit the rolling average of each product's last 15 scores as reviews arrive."""
    store = Store(spark, output)
    _replay_scores(store, folder, pieces, scored.start_rolling_averages)
    return store[history.ROLLING_AVERAGES].read()


def late_reviews(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pieces: int = DEFAULT_NUM_CHUNKS,
) -> DataFrame:
    """Aggregate reviews by event date and measure their lateness, without dropping late data."""
    store = Store(spark, output)
    _replay_scores(store, folder, pieces, scored.start_lateness)
    return trends.daily_lateness(store[history.LATENESS_TALLIES].read())


def stream_drop_alerts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pieces: int = DEFAULT_NUM_CHUNKS,
    rule: DropRule = DropRule(),
) -> DataFrame:
    """Log each drop alert exactly once, recovering baseline, window and cooldown on restart."""
    store = Store(spark, output)
    _replay_scores(
        store, folder, pieces, partial(scored.start_detector, rule=rule), rule
    )
    return store[alerting.ALERT_LOG].read().select(*ALERT_COLUMNS)


def stream_idle_recheck(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pieces: int = DEFAULT_NUM_CHUNKS,
    rule: DropRule = DropRule(),
) -> DataFrame:
    """Run the streaming detector on a backlog, with idle checks based on recorded arrival times.

    Processing-time timers would miss the idle gaps in a backlog. This raises the same alerts as a
    detector running on live traffic, regardless of replay speed or restart points.
    """
    store = Store(spark, output)
    start = partial(scored.start_detector_with_recorded_silences, rule=rule)
    _replay_scores(store, folder, pieces, start, rule)
    alerting.check_quiet_products(store, "end-of-log", END_OF_TIME, rule)
    return store[alerting.ALERT_LOG].read().select(*ALERT_COLUMNS, "raised_by")


def drop_detection_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pieces: int = DEFAULT_NUM_CHUNKS,
    rule: DropRule = DropRule(),
) -> DataFrame:
    """Detect drops in the scored stream, summarise each and keep the latest alert per product."""
    store = Store(spark, output)
    summariser = RecordedSummaries(load(spark, folder, "summary_replies"))
    start = partial(scored.start_detector, rule=rule, summariser=summariser)
    _replay_table(store, folder, "scored_reviews", pieces, start, rule)
    return store[PRODUCT_ALERTS].read()


def upsert_alerts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pieces: int = DEFAULT_NUM_CHUNKS,
) -> DataFrame:
    """Upsert the latest alert per product from the alert stream, preserving ``first_detected``."""
    store = Store(spark, output)
    _replay_table(store, folder, "alert_events", pieces, scored.start_alert_table)
    return store[PRODUCT_ALERTS].read()


def live_idle_timers(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pieces: int = DEFAULT_NUM_CHUNKS,
    rule: DropRule = DropRule(),
) -> DataFrame:
    """Run the detector with processing-time idle timers until the last timer has fired.

    As with live traffic, which idle checks run depends on how fast the data arrives.
    """
    store = Store(spark, output)
    feed = _create_score_feed(store, folder, pieces, rule)
    feed.release(0)
    query = scored.start_clocked_detector(store, feed.stream, rule)
    try:
        runner.await_batch(query)
        for chunk_index in range(1, pieces):
            feed.release(chunk_index)
            runner.await_batch(query, datetime.now(UTC))
        runner.await_batch(
            query, datetime.now(UTC) + timedelta(seconds=rule.idle_seconds)
        )
    finally:
        query.stop()
    return store[alerting.ALERT_LOG].read().select(*ALERT_COLUMNS, "raised_by")


def _create_feed(
    store: Store,
    folder: str,
    table: str,
    rows: DataFrame,
    pieces: int,
    *settings: object,
) -> Feed:
    """Stage rows from an archived table as a replay feed, ordered by their first column."""
    load_label = compute_load_label(store.spark, folder, [table], pieces, *settings)
    feed_name = (
        table if rows.columns == ARCHIVE_TABLES[table].names else f"narrow_{table}"
    )
    return Feed.in_order(store, feed_name, load_label, rows, rows.columns[0], pieces)


def _create_score_feed(store: Store, folder: str, pieces: int, rule: DropRule) -> Feed:
    """Create a replay feed of the scored log, dropping ``body`` to avoid copying unused text."""
    scores_df = load_scored_log(store.spark, folder).drop("body")
    return _create_feed(store, folder, "scored_reviews", scores_df, pieces, rule)


def _replay_table(
    store: Store,
    folder: str,
    table: str,
    pieces: int,
    start: QueryStarter,
    *settings: object,
) -> None:
    feed = _create_feed(
        store, folder, table, load(store.spark, folder, table), pieces, *settings
    )
    replay_feeds([feed], pieces, lambda: start(store, feed.stream))


def _replay_scores(
    store: Store,
    folder: str,
    pieces: int,
    start: QueryStarter,
    rule: DropRule = DropRule(),
) -> None:
    feed = _create_score_feed(store, folder, pieces, rule)
    replay_feeds([feed], pieces, lambda: start(store, feed.stream))


def _replay_messages(
    store: Store, folder: str, pieces: int, start: QueryStarter
) -> None:
    products_label = compute_load_label(store.spark, folder, ["products"])
    _replay_table(store, folder, "review_messages", pieces, start, products_label)


def _replay_reviews(
    store: Store, folder: str, pieces: int, start: QueryStarter
) -> None:
    products_df = load(store.spark, folder, "products")

    def start_on_valid_reviews(store: Store, raw_df: DataFrame) -> StreamingQuery:
        return start(store, messages.filter_valid(messages.decode(raw_df, products_df)))

    _replay_messages(store, folder, pieces, start_on_valid_reviews)
