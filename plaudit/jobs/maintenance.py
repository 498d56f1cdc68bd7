"""Store maintenance to run while the consumer is stopped: quarantine replay and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, lit, when

from plaudit.jobs import history, ingest
from plaudit.jobs.consumer import CONSUMER_TABLES
from plaudit.operators import messages
from plaudit.plans.shapes import broadcast_if_small, run_concurrently
from plaudit.plans.shared_storage import materialised
from plaudit.sources.store import REVIEWS, Store
from plaudit.sources.tables import new_label

COMPACTED_TABLES = (*CONSUMER_TABLES, ingest.INCOMPLETE_SCORINGS, *history.TREND_TABLES)


def replay_quarantine(store: Store, catalogue: DataFrame) -> DataFrame:
    """Decode quarantined messages with an updated catalogue, and store those that are now valid.

    Returns each message's ``msg_offset``, ``old_reason``, ``new_reason``, ``review_id`` and
    ``outcome``: still ``rejected``, ``superseded`` by a later message with its id, ``inserted`` or
    ``updated``. The quarantine table is overwritten last, so a failed replay is safe to rerun.
    """
    store.require([REVIEWS])
    quarantine_table = store[ingest.REJECTED_MESSAGES]
    label = new_label()
    quarantined = quarantine_table.read().withColumnRenamed("reason", "old_reason")
    decoded = materialised(ingest.decode_for_storage(quarantined, catalogue))
    recovered = materialised(_with_outcome(store, messages.filter_valid(decoded)))

    store.mirror(REVIEWS)
    ingest.store_reviews(store, recovered.filter(col("outcome") != "superseded"), label)
    quarantine_table.replace(messages.rejected(decoded), label)

    rejected = decoded.filter(isnotnull("reason")).select(
        "msg_offset", "old_reason", "reason"
    )
    rejected = rejected.withColumn("outcome", lit("rejected"))
    outcomes = recovered.unionByName(rejected, allowMissingColumns=True)
    new_reason = col("reason").alias("new_reason")
    return outcomes.select(
        "msg_offset", "old_reason", new_reason, "review_id", "outcome"
    )


def compact(store: Store) -> list[str]:
    """Compact each table into one load, dropping superseded rows; query results are unchanged.

    Superseded loads written by this process are deleted immediately, so no job may be reading them.
    Returns the paths of the remaining superseded loads, for the storage owner to delete.
    """
    specs = [spec for spec in COMPACTED_TABLES if store[spec].exists()]
    tables = [store[spec] for spec in specs]
    for table, completed_labels in zip(tables, store.settled(specs)):
        if incomplete_labels := table.numbers().keys() - completed_labels:
            raise RuntimeError(
                f"run the unfinished load {min(incomplete_labels)} again before compacting"
            )
    run_concurrently(store.spark, [table.compact for table in tables])
    for table in tables:
        table.free()
    return [path for table in tables for path in table.obsolete_paths()]


def _with_outcome(store: Store, reviews: DataFrame) -> DataFrame:
    latest_offsets = materialised(
        reviews.groupBy("review_id").agg(F.max("msg_offset").alias("newest"))
    )
    existing = (
        store[REVIEWS]
        .read(hidden=True)
        .select(
            "review_id",
            col("msg_offset").alias("stored"),
            lit("updated").alias("action"),
        )
    )
    existing = existing.join(
        broadcast_if_small(latest_offsets), "review_id", "left_semi"
    )
    offset_lookup = materialised(
        latest_offsets.join(existing, "review_id", "left").fillna("inserted", "action")
    )
    is_superseded = greatest("newest", "stored") > col("msg_offset")
    outcome = when(is_superseded, "superseded").otherwise(col("action"))
    return reviews.join(offset_lookup, "review_id").select(
        *reviews.columns, outcome.alias("outcome")
    )
