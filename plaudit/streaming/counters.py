"""Streaming aggregations that tolerate key skew and run no Python code on executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from plaudit import schemas
from plaudit.operators import messages, ranking, reports
from plaudit.plans.shapes import broadcast_if_small
from plaudit.plans.shared_storage import checkpointed
from plaudit.schemas import LONG, STRING, TIMESTAMP
from plaudit.settings import Batching
from plaudit.sources.store import Store
from plaudit.sources.tables import TableSpec
from plaudit.sources.topics import assign_arrival_offsets
from plaudit.streaming import runner

LIVE_TOTALS = TableSpec(
    "live_totals",
    schemas.build_schema(
        product=STRING, **dict.fromkeys(ranking.TOTAL_COLUMNS, LONG), newest=TIMESTAMP
    ),
    key="product",
)
REVIEW_LABELS = TableSpec(
    "review_labels",
    schemas.build_schema(review_id=LONG, product=STRING, sentiment=STRING),
    key="review_id",
)
LABEL_COUNTS = TableSpec(
    "label_counts",
    schemas.build_schema(
        product=STRING, **{label.lower(): LONG for label in schemas.SENTIMENTS}
    ),
    key="product",
)
BATCH_COUNTS = TableSpec(
    "batch_tallies",
    schemas.build_schema(
        window_start=TIMESTAMP,
        review_id=LONG,
        reviews=LONG,
        first_offset=LONG,
        last_offset=LONG,
        body_chars=LONG,
    ),
)

_COUNT_COLUMNS = LABEL_COUNTS.schema.names[1:]


def start_leaderboard(
    store: Store, scorings: DataFrame, interval_seconds: float | None = None
) -> StreamingQuery:
    """Start a query that maintains a table of running totals per product.

    With partial aggregation, the state store receives one row per task for each product.
    """
    max_reviewed_at = F.max("reviewed_at").alias("newest")
    totals_df = (
        scorings.dropna()
        .groupBy("product")
        .agg(*ranking.sum_contributions(), max_reviewed_at)
    )

    def upsert_totals(batch_df: DataFrame, label: str) -> None:
        store[LIVE_TOTALS].upsert(checkpointed(batch_df), label)

    return runner.start(
        totals_df, store, "leaderboard", upsert_totals, interval_seconds, "update"
    )


def leaderboard(store: Store) -> DataFrame:
    metrics_df = ranking.with_metrics(store[LIVE_TOTALS].read())
    leaderboard_df = metrics_df.select("product", *ranking.METRIC_COLUMNS, "newest")
    return ranking.with_rank(leaderboard_df, "smart_weighted_score")


def start_label_counts(
    store: Store, reviews: DataFrame, interval_seconds: float | None = None
) -> StreamingQuery:
    """Start a query that maintains sentiment label counts per product, accounting for edits.

    A keyed table tracks each review's current product and sentiment. Each micro-batch increments
    the counts for its reviews' new values, decrements those for their previous values, and upserts
    the affected products.
    """

    def update_counts(batch_df: DataFrame, label: str) -> None:
        current_df = store[REVIEW_LABELS].upsert(
            assign_arrival_offsets(batch_df), label, order="msg_offset"
        )
        previous_df = store[REVIEW_LABELS].read(before=label)
        previous_df = previous_df.join(
            broadcast_if_small(current_df), "review_id", "left_semi"
        )
        changes_df = current_df.withColumn("step", lit(1)).unionByName(
            previous_df.withColumn("step", lit(-1))
        )
        deltas_df = changes_df.groupBy("product").agg(
            *reports.label_counts(col("step"))
        )
        stored_df = store[LABEL_COUNTS].read(before=label)
        sums = [
            (deltas_df[name] + zeroifnull(stored_df[name])).alias(name)
            for name in _COUNT_COLUMNS
        ]
        counts_df = deltas_df.join(stored_df, "product", "left").select(
            "product", *sums
        )
        store[LABEL_COUNTS].upsert(counts_df, label)

    return runner.start(
        reviews.drop("body"), store, "label_counts", update_counts, interval_seconds
    )


def label_counts(store: Store) -> DataFrame:
    return store[LABEL_COUNTS].read().filter(greatest(*_COUNT_COLUMNS) > 0)


def start_batch_sizes(
    store: Store,
    reviews: DataFrame,
    batching: Batching = Batching(),
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Start a query that appends partial counts for each scoring batch to a table.

    Exact distinct counts without a watermark would keep every ID in streaming state indefinitely.
    Appending partial counts is stateless and never drops late messages.
    """

    def append_counts(batch_df: DataFrame, label: str) -> None:
        store[BATCH_COUNTS].append(
            messages.count_by_review(assign_arrival_offsets(batch_df)), label
        )

    windowed_df = messages.with_window_start(reviews, batching)
    return runner.start(
        windowed_df, store, "batch_sizes", append_counts, interval_seconds
    )


def batch_sizes(store: Store) -> DataFrame:
    return messages.window_sizes(store[BATCH_COUNTS].read())
