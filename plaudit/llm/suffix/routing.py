"""Range-partition suffixes into suffix array buckets.

The partition key is the *core*: the prefix of a suffix that equal windows are guaranteed to share.
Range bounds are estimated from a sample. They only affect load balancing: any routing gives the
same result as long as all tasks use it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, substring, xxhash64

from plaudit.llm.batches import from_byte_buffer, mixed, to_byte_buffer
from plaudit.llm.corpus import sampling_key
from plaudit.llm.suffix.anchors import Suffixes, anchor_span, anchored_suffixes
from plaudit.plans.shared_storage import materialised

# Cap the size of the routing table sent to every task, regardless of corpus size.
MAX_RANGES = 1_024
MAX_CROWDED_CORES = 200_000

_SAMPLES_PER_BUCKET = 128
_SAMPLES_OF_A_CROWD = 16
_SAMPLE_STRIDE = 16


@dataclass(frozen=True)
class Routing:
    """Sorted range bounds and skewed cores. Each range is hash-partitioned into ``parts`` buckets.

    A core is skewed (``crowded``) if it occurs in enough distinct contexts to overload its bucket,
    as boilerplate does. Its windows are re-anchored with a smaller span, and thus longer cores, until
    the cores distinguish the contexts or are whole windows, which are deduplicated within each run.
    """

    bounds: np.ndarray
    parts: int
    crowded: np.ndarray

    @property
    def buckets(self) -> int:
        return (len(self.bounds) + 1) * self.parts

    def routed(self, suffixes: Suffixes) -> tuple[Suffixes, np.ndarray]:
        """Return suffixes representing the same windows, along with their bucket ids."""
        groups, cores = zip(*self.uncrowded(suffixes))
        return Suffixes.joined(groups), np.concatenate(
            [self._bucket(group_cores) for group_cores in cores]
        )

    def uncrowded(self, suffixes: Suffixes) -> Iterator[tuple[Suffixes, np.ndarray]]:
        span = anchor_span(suffixes.length)
        while len(suffixes):
            cores = suffixes.cores(span)
            is_skewed = np.zeros(len(cores), bool)
            if span > 1 and len(self.crowded):
                is_skewed = (
                    self.crowded.take(self.crowded.searchsorted(cores), mode="clip")
                    == cores
                )
            yield suffixes[~is_skewed], cores[~is_skewed]
            span = (span + 1) // 2
            suffixes = suffixes[is_skewed].narrowed(span)

    def _bucket(self, cores: np.ndarray) -> np.ndarray:
        bucket = self.bounds.searchsorted(cores) * self.parts
        if self.parts > 1:
            weights = mixed(np.arange(1, cores.itemsize + 1, dtype=np.uint64))
            hashes = mixed(cores.view(np.uint8).reshape(-1, cores.itemsize) @ weights)
            bucket += (hashes % self.parts).astype(np.int64)
        return bucket


def plan_routing(
    texts: DataFrame, total_bytes: int, length: int, buckets: int
) -> Routing:
    """Build a routing table with about ``buckets`` evenly sized buckets."""
    routing = Routing(_sorted_strings([], length), 1, _sorted_strings([], length))
    if buckets == 1:
        return routing
    sample = _sample_contexts(texts, total_bytes, length, buckets * _SAMPLES_PER_BUCKET)
    routing = replace(routing, crowded=_find_skewed_cores(sample, length))

    num_ranges = min(buckets, MAX_RANGES)
    subsample = (
        sample.orderBy(xxhash64("context"))
        .limit(num_ranges * _SAMPLES_PER_BUCKET)
        .toArrow()
    )
    if not subsample.num_rows:
        return replace(routing, parts=buckets)
    suffixes = _suffixes_from_contexts(subsample["context"].combine_chunks(), length)
    cores = np.sort(
        np.concatenate([group_cores for _, group_cores in routing.uncrowded(suffixes)])
    )
    bounds = cores[np.arange(1, num_ranges) * len(cores) // num_ranges]
    return replace(routing, bounds=bounds, parts=math.ceil(buckets / num_ranges))


def _sample_contexts(
    texts: DataFrame, total_bytes: int, length: int, size: int
) -> DataFrame:
    """Sample about ``size`` suffixes and return their distinct ``context`` values."""

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in anchored_suffixes(batches, length):
            position_keys = mixed(
                suffixes.doc_id.view(np.uint64)
            ) + suffixes.position.view(np.uint64)
            rows = suffixes.context[mixed(position_keys) % _SAMPLE_STRIDE == 0]
            offsets = np.arange(len(rows) + 1) * rows.shape[1]
            yield pa.record_batch({"context": from_byte_buffer(rows.ravel(), offsets)})

    fraction = size * _SAMPLE_STRIDE * (anchor_span(length) + 1) / 2 / total_bytes
    sampled_texts = texts.filter(sampling_key(seed=0) < fraction)
    return materialised(
        sampled_texts.mapInArrow(extract_contexts, "context BINARY").distinct()
    )


def _find_skewed_cores(sample: DataFrame, length: int) -> np.ndarray:
    def detect_skew(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            suffixes = _suffixes_from_contexts(batch["context"], length)
            span = anchor_span(length)
            while span > 1 and len(suffixes):
                unique_cores = np.unique_all(suffixes.cores(span))
                is_skewed = unique_cores.counts >= _SAMPLES_OF_A_CROWD
                cores = pa.array(unique_cores.values[is_skewed].tolist(), pa.binary())
                yield pa.record_batch(
                    {"core": cores, "samples": unique_cores.counts[is_skewed]}
                )
                span = (span + 1) // 2
                suffixes = suffixes[is_skewed[unique_cores.inverse_indices]].narrowed(
                    span
                )
                suffixes = suffixes[
                    np.unique(suffixes.context, axis=0, return_index=True)[1]
                ]

    core = substring("context", 1, length - anchor_span(length) + 1)
    partitioned = sample.repartition(core).sortWithinPartitions("context")
    skewed_cores = partitioned.mapInArrow(detect_skew, "core BINARY, samples BIGINT")
    top_cores = skewed_cores.orderBy(desc("samples"), "core").limit(MAX_CROWDED_CORES)
    return _sorted_strings(top_cores.toArrow()["core"].to_pylist(), length)


def _suffixes_from_contexts(contexts: pa.Array, length: int) -> Suffixes:
    placeholder = np.zeros(len(contexts), np.int64)
    return Suffixes(
        length,
        to_byte_buffer(contexts)[0].reshape(len(contexts), -1),
        placeholder,
        placeholder,
    )


def _sorted_strings(strings: list[bytes], length: int) -> np.ndarray:
    return np.sort(np.array(strings, f"S{length}"))
