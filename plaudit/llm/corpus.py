"""Helpers for reading corpus texts and labels and drawing bounded samples from them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from plaudit.llm.joins import semi_join_by_id, anti_join_by_id
from plaudit.plans.shapes import spread, limit_arrow_batch_size
from plaudit.plans.shared_storage import checkpointed, materialised

CORPUS_TABLES = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def load(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.schema(CORPUS_TABLES[table]).parquet(f"{folder}/{table}.parquet")


def valid_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def select_texts(docs: DataFrame, bytes_per_task: int = 128 << 10) -> DataFrame:
    """Select ``doc_id`` and valid ``text``, repartitioning if the input has too few splits."""
    limit_arrow_batch_size(docs.sparkSession)
    return spread(docs.select(col("doc_id").cast("long"), valid_text()), bytes_per_task)


def drop_null_ids(docs: DataFrame) -> DataFrame:
    return docs.filter(col("doc_id").isNotNull())


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by ``doc_id``, keeping the row with the highest hash.

    Duplicates are found from the ids alone, and only rows with a duplicate id are aggregated.
    """
    docs = drop_null_ids(docs)
    duplicate_ids = (
        docs.groupBy("doc_id").count().filter(col("count") > 1).select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    duplicates = semi_join_by_id(docs, duplicate_ids).groupBy("doc_id")
    row = struct("*")
    deduplicated = duplicates.agg(
        max_by(row, xxhash64(to_json(row))).alias("row")
    ).select("row.*")
    return anti_join_by_id(docs, duplicate_ids).unionByName(deduplicated)


def filter_kept_docs(docs: DataFrame, filter_results: DataFrame) -> DataFrame:
    """Drop documents whose ``kept`` flag is false, leaving the others unchanged."""
    return anti_join_by_id(docs, filter_results.filter(~col("kept")))


def sampling_key(seed: int) -> Column:
    """Hash ``doc_id`` to a deterministic value in [0, 1), independent of the document's content."""
    return shiftrightunsigned(xxhash64("doc_id", lit(seed)), 11) / float(1 << 53)


def sample_rows(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Return the ``size`` rows with the lowest ``sampling_key``, prefiltering to limit the sort."""
    fraction = (2 * size + 100) / max(df.count(), 1)
    return (
        df.filter(sampling_key(seed) < fraction)
        .orderBy(sampling_key(seed), *df.columns)
        .limit(size)
    )


def get_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for documents labelled 0 or 1, excluding any with both."""
    labelled = drop_null_ids(labels).select(
        "doc_id", col(label_col).cast("int").alias("label")
    )
    return (
        labelled.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(col("label") == col("highest"))
        .drop("highest")
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, seed: int
) -> DataFrame:
    """Materialise the ``text`` and ``label`` of at most ``max_rows`` labelled documents.

    The ids are sampled first, so the corpus is scanned once and not shuffled. The result is
    deduplicated on text and label.
    """
    matched_labels = get_binary_labels(labels, label_col).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = broadcast(
        sample_rows(checkpointed(matched_labels), max_rows, seed)
    )
    examples = docs.select("doc_id", valid_text()).join(sampled_labels, "doc_id")
    return materialised(examples.select("text", "label").distinct())


def compute_shard_count(
    spark: SparkSession, total_size: int, max_shard_size: int, least: int
) -> int:
    """Return a shard count that keeps each shard within ``max_shard_size``.

    The count is raised towards one shard per shuffle partition, as long as the shard size does not
    fall below ``least``.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        1,
        math.ceil(total_size / max_shard_size),
        min(num_partitions, total_size // least),
    )
