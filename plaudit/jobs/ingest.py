"""Store incoming reviews and scoring results, and quarantine invalid records."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from plaudit import schemas
from plaudit.jobs.schedule import iter_pending_loads
from plaudit.operators import messages
from plaudit.plans.shared_storage import materialised
from plaudit.schemas import STRING
from plaudit.sources.store import REVIEWS, REVIEW_ANALYSIS, Store
from plaudit.sources.tables import TableSpec

REASON_SCHEMA = schemas.build_schema(reason=STRING)

REJECTED_MESSAGES = TableSpec(
    "rejected_messages", schemas.concat_schemas(schemas.REVIEW_MESSAGES, REASON_SCHEMA)
)
INCOMPLETE_SCORINGS = TableSpec(
    "incomplete_scorings",
    schemas.concat_schemas(schemas.SCORED_REVIEWS.toNullable(), REASON_SCHEMA),
)


def decode_for_storage(raw_messages: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Decode messages for storage, keeping the raw payload only for invalid ones."""
    decoded = messages.decode(raw_messages, catalogue)
    return decoded.withColumn("payload", when(isnotnull("reason"), col("payload")))


def store_messages(store: Store, decoded: DataFrame, label: str) -> None:
    """Quarantine the invalid messages and upsert the reviews."""
    decoded = materialised(decoded)
    quarantine_messages(store, decoded, label)
    store_reviews(store, messages.filter_valid(decoded), label)


def quarantine_messages(store: Store, decoded: DataFrame, label: str) -> DataFrame:
    return store[REJECTED_MESSAGES].append(messages.rejected(decoded), label)


def store_reviews(store: Store, reviews: DataFrame, label: str) -> None:
    """Upsert decoded reviews, keeping the row with the highest ``msg_offset`` for each id."""
    store[REVIEWS].upsert(reviews, label, order="msg_offset")
    store.mirror(REVIEWS)


def build_merge_report(store: Store, label: str) -> DataFrame:
    """Return the reviews stored by a load, each marked as ``inserted`` or ``updated``."""
    table = store[REVIEWS]
    existing = table.read(before=label).select(
        "review_id", lit("updated").alias("action")
    )
    return (
        table.read_load(label)
        .join(existing, "review_id", "left")
        .fillna("inserted", "action")
    )


def store_scorings(store: Store, scored: DataFrame, label: str) -> None:
    """Upsert scored reviews into the analysis table; rows with any null are quarantined instead."""
    store[REVIEW_ANALYSIS].upsert(scored.dropna(), label, order="seq")
    incomplete = scored.filter(reduce(operator.or_, map(isnull, scored.columns)))
    reason = coalesce(
        *(when(isnull(name), f"missing_{name}") for name in scored.columns)
    )
    store[INCOMPLETE_SCORINGS].append(incomplete.withColumn("reason", reason), label)


def store_scorings_through(
    store: Store, all_scorings: DataFrame, last_seq: int
) -> None:
    """Store unprocessed scored reviews up to ``last_seq`` as a scheduled incremental run."""
    tables = store[REVIEW_ANALYSIS], store[INCOMPLETE_SCORINGS]
    for scored, label in iter_pending_loads(all_scorings, last_seq, *tables):
        store_scorings(store, scored, label)
