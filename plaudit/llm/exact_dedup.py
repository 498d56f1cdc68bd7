"""Incremental exact deduplication of a corpus ingested in batches.

Each ingested batch is sealed as an immutable *snapshot* with sharded binary fuse filters of its
digests. A new batch's digests are probed against those filters, and only the positives are joined
to the snapshot's exact-match buckets and compared byte by byte. Duplicates within the batch are
detected separately. Most texts have a unique digest with no filter hit and are never compared.

Texts are equal if they are identical after lower-casing A-Z; null is treated as an empty string.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    percentile_approx,
    pmod,
    sequence,
    when,
    xxhash64,
)

from plaudit.llm.batches import slice_batches
from plaudit.llm.corpus import drop_null_ids, compute_shard_count, valid_text
from plaudit.llm.fuse_filter import FuseFilter
from plaudit.llm.joins import salted_join, semi_join_by_id
from plaudit.plans.shapes import limit_arrow_batch_size
from plaudit.plans.shared_storage import materialised, shuffles_released

SHARD_KEYS = 1_000_000

_FILTERS = (
    "shard BIGINT, shards BIGINT, seed BIGINT, segment_length BIGINT, table BINARY"
)


@dataclass(frozen=True)
class Snapshot:
    """An ingested batch: its ``docs``, their ``members`` rows, and one filter per shard.

    Its exact-match buckets are the group representatives, one per text first seen in this batch.
    """

    docs: DataFrame
    members: DataFrame
    filters: DataFrame

    @classmethod
    def seal(
        cls, docs: DataFrame, members: DataFrame, shard_keys: int = SHARD_KEYS
    ) -> Snapshot:
        """Build a snapshot and its filters from a batch and its ``match_batch`` result."""
        shards = compute_shard_count(
            docs.sparkSession, members.count(), shard_keys, least=100
        )

        def build_filter(shard: pa.Table) -> pa.Table:
            fuse_filter = FuseFilter.of(_keys_to_numpy(shard))
            row = {
                "shard": shard["shard"][0].as_py(),
                "shards": shards,
                **fuse_filter._asdict(),
            }
            return pa.Table.from_pylist([{**row, "table": fuse_filter.table.tobytes()}])

        keys = _get_group_representatives(members).select(
            *_key_and_shard_columns(shards)
        )
        return cls(
            docs,
            members,
            materialised(keys.groupBy("shard").applyInArrow(build_filter, _FILTERS)),
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Snapshot:
        datasets = ("docs", "members", "filters")
        return cls(*(spark.read.parquet(f"{folder}/{dataset}") for dataset in datasets))

    def write(self, folder: str) -> None:
        """Write the snapshot to a new folder as Parquet, storing one text per group."""
        texts = semi_join_by_id(
            self.docs.select("doc_id", "text"), _get_group_representatives(self.members)
        )
        texts.write.parquet(f"{folder}/docs")
        self.members.write.parquet(f"{folder}/members")
        self.filters.write.parquet(f"{folder}/filters")

    def screen(self, digests: DataFrame, shard_keys: int = SHARD_KEYS) -> DataFrame:
        """Filter distinct digests down to those that may be in this snapshot.

        There are no false negatives, and the false positive rate is 1 in 256. Filters are
        cogrouped with their shard's digests instead of broadcast, and are replicated as needed
        to keep each group within ``shard_keys``.
        """
        shards = self.filters.agg(F.max("shards")).first()[0] or 1
        num_replicas = max(1, math.ceil(digests.count() / (shards * shard_keys)))

        def probe(queries: pa.Table, filters: pa.Table) -> pa.Table:
            is_positive = np.zeros(len(queries), bool)
            for row in filters.to_pylist():
                table = np.frombuffer(row["table"], np.uint8)
                fuse_filter = FuseFilter(row["seed"], row["segment_length"], table)
                is_positive = fuse_filter.may_hold(_keys_to_numpy(queries))
            return queries.select(["digest"]).filter(is_positive)

        replica_id = pmod(F.hash("digest"), lit(num_replicas)).alias("copy")
        queries = digests.select(
            "digest", *_key_and_shard_columns(shards), replica_id
        ).groupBy("shard", "copy")
        all_replica_ids = explode(sequence(lit(0), lit(num_replicas - 1)))
        filters = self.filters.withColumn("copy", all_replica_ids)
        return queries.cogroup(filters.groupBy("shard", "copy")).applyInArrow(
            probe, "digest BINARY"
        )

    def texts_with(self, digests: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``digest`` and normalised ``text`` for groups with these digests."""
        buckets = _get_group_representatives(self.members).join(
            digests, "digest", "left_semi"
        )
        return _normalised(semi_join_by_id(self.docs, buckets), with_text=True)


def match_batch(
    docs: DataFrame, snapshots: Sequence[Snapshot] = (), shard_keys: int = SHARD_KEYS
) -> DataFrame:
    """Return ``doc_id``, SHA-256 ``digest`` and ``group_id`` for each document in a new batch.

    Two documents have equal texts if and only if they share a digest and group. ``group_id`` is the
    text's representative in an existing snapshot, or else the batch's highest id with that text.
    """
    docs = drop_null_ids(docs)
    with shuffles_released(docs.sparkSession):
        doc_digests = materialised(_normalised(docs, with_text=False))
        digest_counts = materialised(doc_digests.groupBy("digest").count())
        positives = [
            materialised(snapshot.screen(digest_counts, shard_keys))
            for snapshot in snapshots
        ]
        duplicate_digests = digest_counts.filter(col("count") > 1).select("digest")
        candidate_digests = reduce(DataFrame.union, positives, duplicate_digests)
        candidates = salted_join(
            doc_digests, candidate_digests, ["digest"], "left_semi"
        )
        candidate_texts = materialised(
            _normalised(semi_join_by_id(docs, candidates), with_text=True)
        )

        stored_texts = map(Snapshot.texts_with, snapshots, positives)
        combined_texts = [
            texts.withColumn("stored", lit(True)) for texts in stored_texts
        ]
        combined_texts = reduce(
            DataFrame.union,
            combined_texts,
            candidate_texts.withColumn("stored", lit(False)),
        )
        group_id = coalesce(F.max(when(col("stored"), col("doc_id"))), F.max("doc_id"))
        groups = combined_texts.groupBy("digest", "text").agg(
            group_id.alias("group_id")
        )
        grouped = salted_join(candidate_texts, groups, ["digest", "text"]).drop("text")
        singletons = doc_digests.join(
            candidate_texts, "doc_id", "left_anti"
        ).withColumn("group_id", col("doc_id"))
        return materialised(singletons.unionByName(grouped).distinct())


def find_exact_duplicates(
    docs: DataFrame, batches: int = 2, shard_keys: int = SHARD_KEYS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each document.

    The document with the highest id in each duplicate group is kept. The corpus is ingested in
    roughly ``batches`` id ranges, each matched against the earlier snapshots. Batching does not
    affect the result.

    Rows with a null id are dropped, and rows with the same id and text are counted once.
    """
    docs = drop_null_ids(docs)
    quantiles = lit([(i + 1) / batches for i in range(batches)])
    upper_bounds = sorted(
        set(docs.agg(percentile_approx("doc_id", quantiles)).first()[0] or [0])
    )

    snapshots, remaining = [], docs
    for upper_bound in upper_bounds[:-1]:
        batch = remaining.filter(col("doc_id") <= upper_bound)
        remaining = remaining.filter(col("doc_id") > upper_bound)
        batch_members = match_batch(batch, snapshots, shard_keys)
        snapshots.append(Snapshot.seal(batch, batch_members, shard_keys))
    last_batch_members = match_batch(remaining, snapshots, shard_keys)

    members = reduce(
        DataFrame.union,
        (snapshot.members for snapshot in snapshots),
        last_batch_members,
    )
    groups = members.groupBy("digest", "group_id").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    is_kept = (col("doc_id") == col("keep_id")).alias("kept")
    return salted_join(members, groups, ["digest", "group_id"]).select(
        "doc_id", "keep_id", "group_size", is_kept, "digest"
    )


def _normalised(docs: DataFrame, with_text: bool) -> DataFrame:
    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            texts = pc.ascii_lower(batch["text"])
            digests = [hashlib.sha256(text.as_buffer()).digest() for text in texts]
            doc_digests = pa.record_batch(
                {"doc_id": batch["doc_id"], "digest": digests}
            )
            yield doc_digests.append_column("text", texts) if with_text else doc_digests

    limit_arrow_batch_size(docs.sparkSession)
    schema = "doc_id BIGINT, digest BINARY" + (", text STRING" if with_text else "")
    return docs.select(col("doc_id").cast("long"), valid_text()).mapInArrow(
        normalise, schema
    )


def _get_group_representatives(members: DataFrame) -> DataFrame:
    return members.filter(col("doc_id") == col("group_id"))


def _key_and_shard_columns(shards: int) -> tuple[Column, Column]:
    key = xxhash64("digest")
    return key.alias("key"), pmod(key, lit(shards)).alias("shard")


def _keys_to_numpy(rows: pa.Table) -> np.ndarray:
    return rows["key"].to_numpy().view(np.uint64)
