"""Run an incremental batch job on each micro-batch of a stream with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, isnull, unix_micros
from pyspark.sql.streaming import StreamingQuery

from plaudit import schemas
from plaudit.plans.shared_storage import scratch_scope
from plaudit.sources.store import Store
from plaudit.sources.tables import BATCH_LABEL

BatchHandler = Callable[[DataFrame, str], object]

_POLL_SECONDS = 0.1

# Without a trigger interval, an idle query lists its source every 10 ms, taking CPU from busy ones.
_IMMEDIATE_TRIGGER_MILLIS = 200


def start(
    stream_df: DataFrame,
    store: Store,
    checkpoint_name: str,
    handler: BatchHandler,
    interval_seconds: float | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query, resuming from the store's named checkpoint if it exists.

    The handler receives each micro-batch and a batch label that is stable when Spark replays the
    batch after a failure. If the stream has stateful operators, the handler must consume the whole
    micro-batch exactly once, so it should checkpoint it first. Without an interval, the query
    processes the available data and stops. With an interval of 0, it polls every 200 ms while idle.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids reset with a new checkpoint; the checkpoint's query id keeps labels unique.
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # Rebind the batch to the store's session: a union uses its left side's session. Unlike the
        # query's session, the store's has adaptive execution, compiled code and warm Python workers.
        rebound_df = schemas.empty(store.spark, batch_df.schema).union(batch_df)
        with scratch_scope(store.spark):
            handler(rebound_df, f"{BATCH_LABEL}{query_id}-{batch_id}")

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    if interval_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        trigger_millis = round(interval_seconds * 1000) or _IMMEDIATE_TRIGGER_MILLIS
        writer = writer.trigger(processingTime=f"{trigger_millis} milliseconds")
    return writer.option(
        "checkpointLocation", store.checkpoint_of(checkpoint_name)
    ).start()


def start_with_clock(
    stream_df: DataFrame,
    store: Store,
    checkpoint_name: str,
    handler: Callable[[DataFrame, str, int], object],
    idle_handler: Callable[[str, int], object],
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Like ``start``, but also pass the handler the batch timestamp in epoch microseconds.

    A rate source emits one tick per second to trigger micro-batches while the stream is idle;
    tick-only batches go to ``idle_handler``. The timestamp is checkpointed, so it does not change
    when a micro-batch is replayed.
    """

    def dispatch_batch(batch_df: DataFrame, batch_label: str) -> None:
        data_df = batch_df.filter(isnull("tick"))
        if data_row := data_df.select("now_micros").first():
            handler(
                data_df.drop("tick", "now_micros"), batch_label, data_row.now_micros
            )
        elif tick_row := batch_df.select("now_micros").first():
            idle_handler(batch_label, tick_row.now_micros)

    with_ticks_df = stream_df.unionByName(
        _read_tick_stream(stream_df.sparkSession), allowMissingColumns=True
    )
    timestamped_df = with_ticks_df.withColumn(
        "now_micros", unix_micros(current_timestamp())
    )
    return start(
        timestamped_df, store, checkpoint_name, dispatch_batch, interval_seconds
    )


def start_periodic_query(
    store: Store,
    checkpoint_name: str,
    action: Callable[[], object],
    interval_seconds: float,
) -> StreamingQuery:
    """Start a query that calls ``action`` at the given interval, at most once per second."""
    return start(
        _read_tick_stream(store.spark),
        store,
        checkpoint_name,
        lambda *_: action(),
        interval_seconds,
    )


def await_batch(query: StreamingQuery, since: datetime | None = None) -> None:
    """Block until a micro-batch has completed, ignoring any that started before ``since``.

    A query with a rate source always has more input, so ``processAllAvailable`` might not return.
    """

    def has_completed_batch(progress: dict) -> bool:
        is_recent = (
            since is None or datetime.fromisoformat(progress["timestamp"]) >= since
        )
        return is_recent and "addBatch" in progress["durationMs"]

    while not query.awaitTermination(_POLL_SECONDS):
        if (progress := query.lastProgress) and has_completed_batch(progress):
            return


def _read_tick_stream(spark: SparkSession) -> DataFrame:
    rate_df = spark.readStream.format("rate").option("numPartitions", 1).load()
    return rate_df.select(col("value").alias("tick"))
