"""Join helpers that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from plaudit.plans.shapes import BROADCAST_ROWS
from plaudit.plans.shared_storage import checkpointed

MAX_HOT_KEYS = 10_000

_ROWS_PER_SALT = 32
_SALTS_PER_PARTITION = 4


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    by: str = "doc_id",
) -> DataFrame:
    """Join ``rows`` to a table with one row per key, salting hot keys to spread them over tasks.

    Up to ``MAX_HOT_KEYS`` of the most frequent keys are found by sampling, and their hashes are
    broadcast. Their rows are salted on the column ``by``, and their ``table`` rows are replicated
    per salt. Sampling affects only partition balance, never the result. ``rows`` is read twice.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = xxhash64(*join_keys)
    sample_count = col("count")
    sample = rows.filter(F.hash(by) % _ROWS_PER_SALT == 0)
    key_counts = sample.groupBy(key_hash.alias("_hot")).count().filter(sample_count > 2)
    top_keys = key_counts.orderBy(sample_count.desc(), "_hot").limit(MAX_HOT_KEYS)
    num_salts = least(sample_count, lit(_SALTS_PER_PARTITION * num_partitions)).alias(
        "_salts"
    )
    hot_keys_arrow = top_keys.select("_hot", num_salts).toArrow()
    if not hot_keys_arrow.num_rows:
        return rows.join(table, [*join_keys], how)
    hot_keys = broadcast(rows.sparkSession.createDataFrame(hot_keys_arrow))

    def with_salt_count(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_hot", key_hash)
            .join(hot_keys, "_hot", "left")
            .fillna(1, "_salts")
        )

    row_salt = pmod(xxhash64(by), "_salts").alias("_salt")
    all_salts = explode(sequence(lit(0), col("_salts") - 1)).alias("_salt")
    salted_rows = with_salt_count(rows).select(*rows.columns, row_salt)
    replicated_table = with_salt_count(table).select(*table.columns, all_salts)
    return salted_rows.join(replicated_table, [*join_keys, "_salt"], how).drop("_salt")


def semi_join_by_id(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` appears in ``rows``.

    Up to ``BROADCAST_ROWS`` ids are broadcast to avoid shuffling the text. Above that, a shuffle
    hash join avoids sorting it.
    """
    return _join_by_id(docs, rows, "left_semi")


def anti_join_by_id(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the documents that ``semi_join_by_id`` excludes, using the same join strategy."""
    return _join_by_id(docs, rows, "left_anti")


def _join_by_id(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    ids = checkpointed(rows.select("doc_id"))
    strategy = "broadcast" if ids.count() <= BROADCAST_ROWS else "shuffle_hash"
    # Join on an expression rather than the column name to preserve column order.
    join_condition = col("docs.doc_id") == col("listed.doc_id")
    return docs.alias("docs").join(
        ids.hint(strategy).alias("listed"), join_condition, how
    )
