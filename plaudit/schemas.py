"""Schema definitions for the input tables and the four result tables."""

from __future__ import annotations

from collections.abc import Collection, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()

# Valid sentiment labels for a submitted review.
SENTIMENTS = ("POSITIVE", "NEUTRAL", "NEGATIVE")


def build_schema(optional: Collection[str] = (), **columns: DataType) -> StructType:
    """Build a schema in which only the columns named in ``optional`` are nullable."""
    return StructType(
        [StructField(name, dtype, name in optional) for name, dtype in columns.items()]
    )


def concat_schemas(first: StructType, *others: StructType) -> StructType:
    return StructType([field for schema in (first, *others) for field in schema])


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimiser can prune from unions and joins."""
    columns = ", ".join(
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    )
    return spark.sql(f"SELECT {columns} LIMIT 0")


def create_literal_df(
    spark: SparkSession, schema: StructType, rows: Sequence[tuple]
) -> DataFrame:
    """Create a small DataFrame, such as a job report, via Arrow so it needs no Python worker."""
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), schema.names), schema
    )


REVIEWS = build_schema(
    review_id=LONG,
    product=STRING,
    sentiment=STRING,
    body=STRING,
    reviewer_reputation=INT,
    verified_purchase=BOOLEAN,
    reviewed_at=TIMESTAMP,
)

REVIEW_ANALYSIS = build_schema(
    review_id=LONG,
    product=STRING,
    sentiment_score=INT,
    body=STRING,
    weight=DOUBLE,
    reviewed_at=TIMESTAMP,
)

PRODUCT_RANKING = build_schema(
    seq=LONG,
    product=STRING,
    total_reviews=LONG,
    sum_score=LONG,
    sum_weight=DOUBLE,
    average_score=DOUBLE,
    smart_weighted_score=DOUBLE,
    reviewed_at=TIMESTAMP,
    optional={"smart_weighted_score"},
)

PRODUCT_ALERTS = build_schema(
    product=STRING,
    previous_average=DOUBLE,
    current_average=DOUBLE,
    drop_percentage=DOUBLE,
    severity=STRING,
    summary=STRING,
    first_detected=TIMESTAMP,
    alerted_at=TIMESTAMP,
)

REVIEW_MESSAGES = build_schema(
    msg_offset=LONG, received_at=TIMESTAMP, payload=STRING, optional={"payload"}
)

SCORING_REPLIES = build_schema(
    call_id=LONG,
    window_start=TIMESTAMP,
    replied_at=TIMESTAMP,
    envelope=STRING,
    optional={"envelope"},
)

SCORED_REVIEWS = build_schema(
    seq=LONG,
    review_id=LONG,
    product=STRING,
    sentiment_score=INT,
    body=STRING,
    weight=DOUBLE,
    reviewed_at=TIMESTAMP,
    scored_at=TIMESTAMP,
    optional={"product", "body", "reviewed_at"},
)

SUMMARY_REPLIES = build_schema(
    reply_id=LONG,
    product=STRING,
    request_no=LONG,
    envelope=STRING,
    optional={"envelope"},
)

ALERT_EVENTS = build_schema(
    event_seq=LONG,
    product=STRING,
    previous_average=DOUBLE,
    current_average=DOUBLE,
    drop_percentage=DOUBLE,
    severity=STRING,
    summary=STRING,
    alerted_at=TIMESTAMP,
)

LABEL_MIX = build_schema(
    product=STRING,
    positive_pct=INT,
    neutral_pct=INT,
    negative_pct=INT,
    optional={"product", "positive_pct", "neutral_pct", "negative_pct"},
)

DATASET_PLANS = build_schema(
    plan_id=LONG,
    stage=STRING,
    review_count=INT,
    mixes=ArrayType(LABEL_MIX),
    optional={"review_count", "mixes"},
)

DATASET_REPLIES = build_schema(
    reply_id=LONG, plan_id=LONG, envelope=STRING, optional={"envelope"}
)

PRODUCTS = build_schema(
    product=STRING, title=STRING, spellings=ArrayType(STRING), optional={"spellings"}
)

SENTIMENT_LEXICON = build_schema(
    term=STRING, polarity=INT, optional={"term", "polarity"}
)
