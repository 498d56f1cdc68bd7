"""Archive readers. An archive holds one ``<table>.parquet`` file or directory per input table."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from plaudit import schemas
from plaudit.folders import Folder

ARCHIVE_TABLES = {
    "review_messages": schemas.REVIEW_MESSAGES,
    "scoring_replies": schemas.SCORING_REPLIES,
    "retry_replies": schemas.SCORING_REPLIES,
    "reviews": schemas.REVIEWS,
    "scored_reviews": schemas.SCORED_REVIEWS,
    "summary_replies": schemas.SUMMARY_REPLIES,
    "alert_events": schemas.ALERT_EVENTS,
    "dataset_plans": schemas.DATASET_PLANS,
    "dataset_replies": schemas.DATASET_REPLIES,
    "products": schemas.PRODUCTS,
    "sentiment_lexicon": schemas.SENTIMENT_LEXICON,
}


def load(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_TABLES[table]).parquet(f"{folder}/{table}.parquet")


def load_scored_log(spark: SparkSession, folder: str) -> DataFrame:
    """Load the scored reviews, dropping rows with a null product, body or review timestamp."""
    return load(spark, folder, "scored_reviews").dropna()


def compute_load_label(
    spark: SparkSession, folder: str, tables: Sequence[str], *settings: object
) -> str:
    """Compute a load's idempotency key by hashing its tables' file versions and its settings.

    The label is stable while the files and settings are unchanged, so a store ingests the same
    input only once and can distinguish it from other inputs.
    """
    versions = [
        Folder(spark, folder).version_of(f"{table}.parquet") for table in tables
    ]
    return f"archive-{hashlib.sha256(repr((versions, settings)).encode()).hexdigest()[:24]}"
