"""Helpers that tune how Spark executes a query plan without changing its result."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    expr,
    inline,
    octet_length,
    struct,
    zeroifnull,
)

from plaudit.plans.shared_storage import checkpointed, materialised

Result = TypeVar("Result")

# Maximum rows of a single key per task before the key is split into slices.
SLICE_ROWS_CONF = "spark.plaudit.sliceRows"
DEFAULT_SLICE_ROWS = 150_000

# Maximum bytes of text per task for operations that hold per-token data.
TASK_TEXT_BYTES_CONF = "spark.plaudit.taskTextBytes"
DEFAULT_TASK_TEXT_BYTES = 16 << 20

BROADCAST_ROWS = 1_000_000
LOOKUP_BYTES = 16 << 20
CONCURRENT_ACTIONS = 8
ARROW_BATCH_BYTES = 4 << 20

_ARROW_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_STORED_BYTES_PER_ROW = 32
_SMALLEST_SPLIT_BYTES = 4 << 20
_BYTES_WORTH_A_TASK = 128 << 10


def slice_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(SLICE_ROWS_CONF, str(DEFAULT_SLICE_ROWS)))


def estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate total source size without running a job; unknown sizes yield a very large value."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        sources.apply(i).computeStats().sizeInBytes() for i in range(sources.size())
    )


def is_small_source(rows: DataFrame, max_rows: int | None = None) -> bool:
    """Return whether the sources are too small to justify counting or splitting the rows."""
    max_rows = max_rows or slice_rows(rows.sparkSession)
    return estimate_source_bytes(rows) <= max_rows * _STORED_BYTES_PER_ROW


def materialize_if_needed(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame for reuse, unless it is small enough that recomputing is cheaper."""
    return rows if is_small_source(rows) else materialised(rows)


def spread(scan_df: DataFrame, bytes_per_task: int = _BYTES_WORTH_A_TASK) -> DataFrame:
    """Repartition a scan that has too few input splits to parallelise expensive per-row work.

    Large inputs already have a split for every core and are returned unchanged.
    """
    source_bytes = 0 if scan_df.isStreaming else estimate_source_bytes(scan_df)
    num_partitions = min(
        scan_df.sparkSession.sparkContext.defaultParallelism,
        source_bytes // bytes_per_task,
    )
    estimated_splits = 1 + source_bytes // _SMALLEST_SPLIT_BYTES
    return (
        scan_df.repartition(num_partitions)
        if num_partitions >= 2 * estimated_splits
        else scan_df
    )


def repartition_by_text_size(rows: DataFrame, text: str, *keys: str) -> DataFrame:
    """Repartition, by ``keys`` if given, scaling the partition count with the total text size.

    Spark sizes tasks by compressed bytes, a poor estimate once every token becomes a row or a
    feature. The input is read twice.
    """
    spark = rows.sparkSession
    row_bytes = zeroifnull(octet_length(text)) + _STORED_BYTES_PER_ROW
    total_bytes = rows.agg(F.sum(row_bytes)).first()[0] or 0
    max_task_bytes = int(
        spark.conf.get(TASK_TEXT_BYTES_CONF, str(DEFAULT_TASK_TEXT_BYTES))
    )
    min_partitions = min(
        spark.sparkContext.defaultParallelism, total_bytes // _BYTES_WORTH_A_TASK
    )
    return rows.repartition(
        max(1, min_partitions, math.ceil(total_bytes / max_task_bytes)), *keys
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    The executor and its Python worker hold several off-heap copies of each batch.
    """
    if spark.conf.get(_ARROW_BATCH_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_CONF, ARROW_BATCH_BYTES)


def broadcast_if_small(
    narrow_df: DataFrame, max_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a DataFrame without text columns if it has at most ``max_rows`` rows.

    Adaptive query execution would also detect this, but only after shuffling the large side of the
    join. Small sources skip the count and rely on Spark's automatic broadcast threshold.
    """
    if is_small_source(narrow_df):
        return narrow_df
    rows = checkpointed(narrow_df)
    return broadcast(rows) if rows.count() <= max_rows else rows


def broadcast_lookup_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table, such as the catalogue, if its files are small enough.

    Larger tables use a shuffle join, where adaptive query execution handles skewed keys.
    """
    return broadcast(table) if estimate_source_bytes(table) <= LOOKUP_BYTES else table


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters and projections do not recompute them.

    Predicate pushdown inlines projected expressions into filters, but not through a generator.
    A generator over a single-element array blocks this without adding or dropping rows.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(values)))


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: str, keep_first: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row per key by ``order``, with ``keep_first`` columns from the earliest.

    Rows with the same key and ``order`` must be exact duplicates. Partial aggregation reduces each
    partition to one row per key before the shuffle, and unused columns are pruned, not shuffled.
    """
    agg_exprs = [
        expr(
            f"{'min_by' if name in keep_first else 'max_by'}(`{name}`, `{order}`) AS `{name}`"
        )
        for name in rows.columns
        if name not in keys
    ]
    return rows.groupBy(*keys).agg(*agg_exprs).select(*rows.columns)


def first_per_key(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    return latest_per_key(rows, keys, order, keep_first=rows.columns)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently; wait for all before raising the first error."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
