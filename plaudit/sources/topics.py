"""Readers and writers for the review topic, backed by Kafka or by a folder.

Messages are read as ``msg_offset, received_at, payload``. The Kafka functions require Spark's Kafka
connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, make_valid_utf8, unix_micros
from pyspark.sql.types import StructType

from plaudit.folders import Folder
from plaudit.plans.ordered import in_order, running_count

DEFAULT_TOPIC = "reviews"
MAX_BYTES_PER_BATCH = 8 << 30

_KAFKA_POSITION_COLUMNS = ("partition", "offset")


def read_kafka_stream(
    spark: SparkSession,
    servers: str,
    topic: str = DEFAULT_TOPIC,
    starting_offsets: str = "latest",
    max_messages_per_batch: int = 10_000_000,
) -> DataFrame:
    reader = spark.readStream.format("kafka").options(
        **{"kafka.bootstrap.servers": servers},
        subscribe=topic,
        startingOffsets=starting_offsets,
        maxOffsetsPerTrigger=max_messages_per_batch,
        minPartitions=spark.sparkContext.defaultParallelism,
    )
    return messages_from_kafka(reader.load())


def messages_from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages with a provisional ``msg_offset``.

    Call ``assign_arrival_offsets`` on each micro-batch to get the final offsets. Until then,
    ``msg_offset`` is the micro-batch timestamp in nanoseconds, which Spark checkpoints.
    """
    return records.select(
        (unix_micros(current_timestamp()) * 1_000).alias("msg_offset"),
        col("timestamp").alias("received_at"),
        make_valid_utf8(col("value").cast("string")).alias("payload"),
        *_KAFKA_POSITION_COLUMNS,
    )


def assign_arrival_offsets(batch_df: DataFrame) -> DataFrame:
    """Assign ``msg_offset`` in a Kafka micro-batch, ordered by arrival time, partition and offset.

    Kafka offsets are not comparable across partitions, and an edit can arrive on any partition.
    Batches from other sources are returned unchanged.
    """
    if not set(_KAFKA_POSITION_COLUMNS) <= set(batch_df.columns):
        return batch_df
    numbered_df = in_order(
        batch_df, [], ["received_at", *_KAFKA_POSITION_COLUMNS], place=running_count()
    )
    offset = col("msg_offset") + col("place")
    return numbered_df.withColumn("msg_offset", offset).drop(
        "place", *_KAFKA_POSITION_COLUMNS
    )


def publish_to_kafka(
    messages: DataFrame, servers: str, topic: str = DEFAULT_TOPIC
) -> None:
    """Publish the ``message`` column as unkeyed records with at-least-once delivery."""
    writer = messages.select(col("message").alias("value")).write.format("kafka")
    writer.options(**{"kafka.bootstrap.servers": servers}, topic=topic).save()


def read_folder_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_bytes_per_batch: int | None = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from the folder and its subfolders.

    Any backlog is processed oldest first, in micro-batches of whole files.
    """
    rate_limit = (
        {"maxBytesPerTrigger": max_bytes_per_batch} if max_bytes_per_batch else {}
    )
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **rate_limit
    )
    return reader.parquet(folder)


def publish_to_folder(messages: DataFrame, folder: str, label: str) -> DataFrame:
    """Write the ``message`` column as text lines, unless the label is already published.

    Returns the lines published under the label.
    """
    output_folder = Folder(messages.sparkSession, f"{folder}/{label}")
    attempt = output_folder.write_once(
        lambda: messages.select("message").write.format("text")
    )
    return messages.sparkSession.read.text(
        output_folder.child(attempt), lineSep="\n"
    ).toDF("message")
