"""Store model replies one bucket at a time, to limit the paid calls lost on failure."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, xxhash64

from plaudit.plans.shared_storage import materialised
from plaudit.sources.tables import ParquetTable

# Each bucket runs as a Spark job, so cap the count. Above the cap, bucket size grows instead.
MAX_BUCKETS = 1_000

_BUCKET_COLUMN = "call_bucket"
_BUCKETS_PER_SHUFFLE = 32


def fetch_and_store_replies(
    table: ParquetTable,
    label: str,
    requests: DataFrame,
    key_columns: Sequence[str],
    fetch_replies: Callable[[DataFrame], DataFrame],
    calls_per_save: int,
) -> DataFrame:
    """Fetch replies to the requests, append them to the table, and return the stored rows.

    Requests are hash-bucketed on ``key_columns``, and each bucket is written as a separate load.
    Rerunning with the same label fetches only the missing buckets.
    """
    num_buckets = min(MAX_BUCKETS, math.ceil(requests.count() / calls_per_save))
    if num_buckets <= 1:
        return table.append(fetch_replies(requests), label)

    labels = [f"{label}-{bucket}-of-{num_buckets}" for bucket in range(num_buckets)]
    saved_loads = table.numbers()
    if missing_buckets := [
        bucket for bucket in range(num_buckets) if labels[bucket] not in saved_loads
    ]:
        staged = _stage_buckets(requests, key_columns, num_buckets, missing_buckets)
        for bucket in missing_buckets:
            bucket_requests = staged.filter(col(_BUCKET_COLUMN) == bucket).drop(
                _BUCKET_COLUMN
            )
            table.append(fetch_replies(bucket_requests), labels[bucket])
    return table.read_load(*labels)


def _stage_buckets(
    requests: DataFrame,
    key_columns: Sequence[str],
    num_buckets: int,
    bucket_ids: list[int],
) -> DataFrame:
    """Stage each given bucket as one file per core, so model calls need no further shuffle."""
    num_cores = requests.sparkSession.sparkContext.defaultParallelism
    bucketed = requests.withColumn(
        _BUCKET_COLUMN, pmod(xxhash64(*key_columns), lit(num_buckets))
    )
    bucket_group = floor(col(_BUCKET_COLUMN) / _BUCKETS_PER_SHUFFLE)
    partition_id = (
        bucket_group * num_cores + pmod(F.hash(*key_columns), lit(num_cores))
    ).cast("int")
    num_partitions = math.ceil(num_buckets / _BUCKETS_PER_SHUFFLE) * num_cores
    repartitioned = bucketed.filter(
        col(_BUCKET_COLUMN).isin(bucket_ids)
    ).repartitionById(num_partitions, partition_id)
    return materialised(repartitioned, partition_by=_BUCKET_COLUMN)
