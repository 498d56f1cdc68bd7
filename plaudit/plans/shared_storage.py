"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from plaudit.folders import Folder, ScratchFolder

_SCRATCH_PROPERTY = "plaudit.scratchFolder"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# DataFrames already in shared storage, tracked to avoid writing them again.
_materialized_frames: weakref.WeakSet[DataFrame] = weakref.WeakSet()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory configured in ``spark.checkpoint.dir``.

    A checkpoint directory is required on a cluster. Local mode falls back to a temporary one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="plaudit-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_scratch_folder(spark: SparkSession) -> ScratchFolder:
    """Create a scratch folder in shared storage that is kept until the application exits."""
    return ScratchFolder(spark, get_shared_folder(spark))


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, truncating lineage, unless already materialised."""
    if rows not in _materialized_frames:
        get_shared_folder(rows.sparkSession)
        rows = rows.checkpoint()
        _materialized_frames.add(rows)
    return rows


def materialised(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialise a DataFrame as Parquet, for input-sized data that is read repeatedly.

    Unlike ``checkpointed``, this allows column pruning, partition pruning on ``partition_by`` and
    accurate size statistics. The files share the lifetime of the ``get_working_folder`` folder.
    """
    if rows in _materialized_frames and partition_by is None:
        return rows
    spark = rows.sparkSession
    name = uuid.uuid4().hex
    writer = rows.write.format("parquet")
    folder = get_working_folder(spark)
    folder.write(name, writer.partitionBy(partition_by) if partition_by else writer)
    return mark_materialized(spark.read.schema(rows.schema).parquet(folder.child(name)))


def mark_materialized(scan_df: DataFrame) -> DataFrame:
    """Mark a direct scan of shared storage as materialised so that it is not written again."""
    _materialized_frames.add(scan_df)
    return scan_df


def get_working_folder(spark: SparkSession) -> Folder:
    """Return the enclosing ``scratch_scope`` folder, or a new application-scoped scratch folder."""
    scope_path = spark.sparkContext.getLocalProperty(_SCRATCH_PROPERTY)
    return Folder(spark, scope_path) if scope_path else create_scratch_folder(spark)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's ``materialised`` files on exit, so that streams do not accumulate them."""
    sc = spark.sparkContext
    scratch_folder = create_scratch_folder(spark)
    previous_path = sc.getLocalProperty(_SCRATCH_PROPERTY)
    sc.setLocalProperty(_SCRATCH_PROPERTY, scratch_folder.path)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_PROPERTY, previous_path)
        scratch_folder.remove()


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each action in the block as soon as that action finishes.

    Otherwise they remain until the next garbage collection and accumulate over a long job.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
