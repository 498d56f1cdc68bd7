"""Helpers for building test data."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plaudit import schemas
from plaudit.sources.archive import ARCHIVE_TABLES

START = datetime(2025, 3, 1, tzinfo=UTC)
ABSENT = object()

Row = dict[str, Any]


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_arrow_table(schema: StructType, rows: Iterable[Row]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema.toNullable()))


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[Row]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema.toNullable())


def write_archive(folder: Path, **tables: list[Row]) -> str:
    """Write every archive table as Parquet, leaving unspecified tables empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in ARCHIVE_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_dicts(df: DataFrame) -> list[Row]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect column values in row order as tuples, or as scalars if one column is specified."""
    rows = [tuple(row[name] for name in columns or row) for row in collect_dicts(df)]
    return [row[0] for row in rows] if len(columns) == 1 else rows


@contextmanager
def session_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return Spark's metrics for each stage it executed."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # Once the status store is full, Spark evicts skipped stages first, regardless of age.
    retained_ids = filter(
        tracker.getStageInfo,
        sorted({stage_id for job in jobs for stage_id in job.stageIds}),
    )
    stages = map(status_store.lastStageAttempt, retained_ids)
    return [stage for stage in stages if stage.numCompleteTasks()]


def catalogue(spark: SparkSession, *codes: str) -> DataFrame:
    return make_df(
        spark, schemas.PRODUCTS, [{"product": code, "title": code} for code in codes]
    )


def payload(**overrides: Any) -> str:
    """Build a JSON payload from valid defaults and overrides, omitting ``ABSENT`` fields."""
    fields = {
        "id": 1,
        "product": "SKY",
        "sentiment": "POSITIVE",
        "body": "sky is great",
        "reviewerReputation": 5,
        "verifiedPurchase": True,
        "timestamp": int(START.timestamp() * 1000),
        **overrides,
    }
    return json.dumps(
        {name: value for name, value in fields.items() if value is not ABSENT}
    )


def message(offset: int, second: float = 0, **overrides: Any) -> Row:
    return {
        "msg_offset": offset,
        "received_at": at(second),
        "payload": payload(**overrides),
    }


def wrapped(text: Any) -> str:
    return json.dumps({"content": [{"text": text}]})


def envelope(answer: Any) -> str:
    return wrapped(json.dumps(answer))


def make_scoring_reply(call_id: int, window_second: int, *answers: tuple) -> Row:
    """Build a scoring reply from (id, product, score) tuples."""
    entries = [
        dict(zip(("id", "product", "sentimentScore"), answer)) for answer in answers
    ]
    return {
        "call_id": call_id,
        "window_start": at(window_second),
        "replied_at": at(window_second + 35),
        "envelope": envelope(entries),
    }


def review(review_id: int, body: str = "fine", **overrides: Any) -> Row:
    return {
        "review_id": review_id,
        "product": "SKY",
        "sentiment": "NEUTRAL",
        "body": body,
        "reviewer_reputation": 5,
        "verified_purchase": True,
        "reviewed_at": START,
        **overrides,
    }


def scoring(seq: int, score: int, weight: float = 1.0, **overrides: Any) -> Row:
    return {
        "seq": seq,
        "review_id": seq,
        "product": "SKY",
        "sentiment_score": score,
        "body": f"text {seq}",
        "weight": weight,
        "reviewed_at": at(seq),
        "scored_at": at(seq),
        **overrides,
    }


def make_scored_log(
    spark: SparkSession, scores: Iterable[int], first_seq: int = 1
) -> DataFrame:
    rows = [scoring(seq, score) for seq, score in enumerate(scores, first_seq)]
    return make_df(spark, schemas.SCORED_REVIEWS, rows)
