"""JSON serialisation, validation and batching of review messages."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    timestamp_millis,
    to_json,
    unix_millis,
    when,
)

from plaudit import schemas
from plaudit.functions import strict_json
from plaudit.functions.times import window_start
from plaudit.plans.shapes import (
    broadcast_lookup_if_small,
    with_columns_evaluated_once,
    spread,
)
from plaudit.settings import Batching

# The wire format in field order, as (column, JSON field, SQL type). Timestamps are epoch millis.
WIRE_FIELDS = (
    ("review_id", "id", "bigint"),
    ("product", "product", "string"),
    ("sentiment", "sentiment", "string"),
    ("body", "body", "string"),
    ("reviewer_reputation", "reviewerReputation", "int"),
    ("verified_purchase", "verifiedPurchase", "boolean"),
    ("reviewed_at", "timestamp", "bigint"),
)
WIRE_DEFAULTS = {"reviewer_reputation": 0, "verified_purchase": False}
MAX_TIMESTAMP_MILLIS = 253_402_300_799_999


def encode(reviews: DataFrame) -> DataFrame:
    """Serialise each review to a JSON ``message``."""
    with_millis = reviews.withColumn("reviewed_at", unix_millis("reviewed_at"))
    fields = struct(*(col(column).alias(name) for column, name, _ in WIRE_FIELDS))
    return with_millis.select(
        to_json(fields, {"ignoreNullFields": "false"}).alias("message")
    )


def flag_catalogued(df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add a ``catalogued`` flag that is true if the product exactly matches a catalogue code."""
    codes = catalogue.select("product", lit(True).alias("catalogued"))
    joined = df.join(broadcast_lookup_if_small(codes), "product", "left")
    return joined.select(*df.columns, col("catalogued").isNotNull().alias("catalogued"))


def decode(messages: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Parse each message into review columns and add a rejection ``reason`` (null if valid).

    In order of precedence, the reasons are ``malformed`` (not a JSON object, or a field is mistyped
    or out of range), ``missing_field``, ``unknown_product`` and ``unknown_sentiment``.
    """
    strict_json.allow_duplicate_keys(messages.sparkSession)
    field_types = {name: sql_type for _, name, sql_type in WIRE_FIELDS}
    record = strict_json.parse_record(col("payload"), field_types)
    parsed = with_columns_evaluated_once(spread(messages), _json=record).withColumns(
        {column: col(f"_json.{name}") for column, name, _ in WIRE_FIELDS}
    )

    null_checks = [
        isnull(column) for column, _, _ in WIRE_FIELDS if column not in WIRE_DEFAULTS
    ]
    is_valid_timestamp = col("reviewed_at").between(0, MAX_TIMESTAMP_MILLIS)
    reason = (
        when(isnull("_json") | ~is_valid_timestamp, "malformed")
        .when(reduce(operator.or_, null_checks), "missing_field")
        .when(~col("catalogued"), "unknown_product")
        .when(~col("sentiment").isin(*schemas.SENTIMENTS), "unknown_sentiment")
    )
    output_columns = {
        "reason": reason,
        "reviewed_at": when(is_valid_timestamp, timestamp_millis("reviewed_at")),
        **{
            column: coalesce(column, lit(value))
            for column, value in WIRE_DEFAULTS.items()
        },
    }
    return (
        flag_catalogued(parsed, catalogue)
        .withColumns(output_columns)
        .drop("_json", "catalogued")
    )


def filter_valid(decoded: DataFrame) -> DataFrame:
    """Return the valid reviews with their offsets and arrival times."""
    return decoded.filter(isnull("reason")).drop("payload", "reason")


def rejected(decoded: DataFrame) -> DataFrame:
    """Return the invalid messages with their ``reason``, unchanged for repair and replay."""
    return decoded.filter(isnotnull("reason")).select(
        *schemas.REVIEW_MESSAGES.names, "reason"
    )


def with_window_start(reviews: DataFrame, batching: Batching = Batching()) -> DataFrame:
    """Add the ``window_start`` of the scoring batch that each review arrived in."""
    return reviews.withColumn(
        "window_start", window_start("received_at", batching.window_seconds)
    )


def count_by_review(batched: DataFrame) -> DataFrame:
    """Count messages per window and review. Results from multiple loads can be appended."""
    return batched.groupBy("window_start", "review_id").agg(
        count("*").alias("reviews"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.sum(length("body")).alias("body_chars"),
    )


def window_sizes(partial_counts: DataFrame) -> DataFrame:
    """Aggregate any number of ``count_by_review`` results into size metrics per scoring batch."""
    return partial_counts.groupBy("window_start").agg(
        F.sum("reviews").alias("reviews"),
        count_distinct("review_id").alias("distinct_ids"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum("body_chars").alias("body_chars"),
    )
