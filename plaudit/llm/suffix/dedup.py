"""Exact substring deduplication: remove every passage that occurs earlier in the corpus.

1. Tasks sort the anchored suffixes of their documents into runs (``anchors``).
2. The runs are range-partitioned (``routing``), front-coded and shuffled (``runs``).
3. Each receiver merges its runs (``loser_tree``) into a range of the suffix array. The merge also
   produces the longest common prefix (LCP) lengths, which are used to identify duplicates.

Hashes are only used to select anchors. Every match is determined by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from plaudit.llm.batches import changes
from plaudit.llm.corpus import (
    drop_null_ids,
    compute_shard_count,
    select_texts,
    valid_text,
)
from plaudit.llm.suffix.anchors import (
    Suffixes,
    anchor_span,
    anchored_suffixes,
    matrix_to_strings,
    common_prefix_lengths,
)
from plaudit.llm.suffix.routing import Routing, plan_routing
from plaudit.llm.suffix.runs import (
    EMPTY_SPANS,
    SHUFFLE_BLOCK_SCHEMA,
    Exchange,
    MergedChunk,
    ReceivedRuns,
    merge_spans,
)
from plaudit.plans.shared_storage import materialised, shuffles_released

MIN_LENGTH = 100
BUCKET_SUFFIXES = 250_000
FAN_OUT = 1_024

_SPAN_LIST = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
_LONGEST_CHARACTER = 4
_CONTINUATION_BYTES = (b"\x80", b"\xbf")


def find_duplicate_spans(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    bucket_suffixes: int = BUCKET_SUFFIXES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` (exclusive) of each maximal duplicate UTF-8 byte span.

    A byte is a duplicate if it lies in a ``min_length``-byte window that also occurs earlier: in a
    document with a smaller id, or at a smaller offset in the same one. Matches may overlap but never
    cross document boundaries.

    A task holds about ``bucket_suffixes`` suffixes at a time, regardless of text length. It splits a
    run across at most ``fan_out`` receivers; a corpus with more buckets uses a multi-level shuffle.

    Null, empty and too-short texts have no spans, and rows with a null id are ignored. Rows with the
    same id count as one document: neither is earlier than the other.
    """
    if min_length < 2 or fan_out < 2:
        raise ValueError("min_length and fan_out must be at least 2")
    spark = docs.sparkSession
    texts = select_texts(drop_null_ids(docs))
    total_bytes = (
        docs.agg(F.sum(octet_length(col("text").cast("string")))).first()[0] or 0
    )
    suffix_count = 2 * total_bytes // (anchor_span(min_length) + 1)
    num_buckets = compute_shard_count(spark, suffix_count, bucket_suffixes, least=2_000)
    routing = plan_routing(texts, total_bytes, min_length, num_buckets)

    levels = [Exchange(routing.buckets, 1)]
    while levels[0].width * fan_out < routing.buckets:
        levels.insert(0, Exchange(routing.buckets, levels[0].width * fan_out))

    # Use a deterministic order so that a retried task produces the same runs.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    sort_partition = partial(
        _sort_runs, min_length, bucket_suffixes, routing, levels[0]
    )
    blocks = sorted_texts.mapInArrow(
        sort_partition, SHUFFLE_BLOCK_SCHEMA
    ).repartitionById(routing.buckets, "task")
    for level in levels[1:]:
        blocks = blocks.mapInArrow(
            partial(_merge_and_forward, min_length, level), SHUFFLE_BLOCK_SCHEMA
        )
        blocks = blocks.repartitionById(routing.buckets, "task")
    duplicate_spans = blocks.mapInArrow(
        partial(_merge_and_scan, min_length), "doc_id BIGINT, start BIGINT, end BIGINT"
    )
    with shuffles_released(spark):
        return materialised(_merge_overlapping_spans(duplicate_spans))


def compute_span_removals(
    docs: DataFrame, min_length: int = MIN_LENGTH, **tuning: int
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the sorted duplicate ``spans`` and ``kept_bytes`` per row.

    Null text is treated as empty, and a row with a null id keeps all its bytes. Removal is
    byte-exact and may split a character; use ``remove_duplicate_spans`` to get valid text.
    """
    content = docs.select(
        col("doc_id").cast("long"), valid_text().cast("binary").alias("bytes")
    )
    joined, spans = _join_spans(
        content, find_duplicate_spans(docs, min_length, **tuning)
    )
    kept_bytes = _remove_spans(col("bytes"), spans, whole_characters=False)
    return joined.select(
        content["doc_id"],
        F.length("bytes").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        kept_bytes.cast("binary").alias("kept_bytes"),
    )


def remove_duplicate_spans(
    docs: DataFrame, min_length: int = MIN_LENGTH, **tuning: int
) -> DataFrame:
    """Remove duplicate spans from ``text``, preserving all rows and columns.

    Null text becomes empty. A character that partially overlaps a span is removed entirely.
    """
    joined, spans = _join_spans(docs, find_duplicate_spans(docs, min_length, **tuning))
    # Bind the text to a lambda variable so it is converted once rather than once per span.
    content = array(valid_text().cast("binary"))
    text = transform(
        content, lambda data: _remove_spans(data, spans, whole_characters=True)
    )[0]
    return joined.select(
        [text.alias(name) if name == "text" else docs[name] for name in docs.columns]
    )


def _sort_runs(
    length: int,
    run_size: int,
    routing: Routing,
    level: Exchange,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    routed = map(routing.routed, anchored_suffixes(batches, length))
    sender_id = TaskContext.get().partitionId()
    for run_index, first_batch in enumerate(routed):
        remaining = chain([first_batch], routed)
        yield from level.parcels(
            *_read_run(remaining, length, run_size), EMPTY_SPANS, sender_id, run_index
        )


def _read_run(
    routed: Iterator[tuple[Suffixes, np.ndarray]], length: int, size: int
) -> tuple[Suffixes, np.ndarray]:
    """Read about ``size`` suffixes and their buckets. The buffer grows in place to avoid a copy."""
    context, metadata = bytearray(), []
    for suffixes, bucket in routed:
        context += suffixes.context.tobytes()
        metadata.append(np.stack([suffixes.doc_id, suffixes.position, bucket]))
        if (size := size - len(suffixes)) <= 0:
            break
    doc_id, position, bucket = np.hstack(metadata)
    rows = np.frombuffer(context, np.uint8).reshape(len(doc_id), -1)
    return Suffixes(length, rows, doc_id, position), bucket


def _merge_and_forward(
    length: int, level: Exchange, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sender_id = TaskContext.get().partitionId()
    for chunk in ReceivedRuns(batches, length).merged():
        yield from level.parcels(
            chunk.suffixes(length), chunk.bucket, chunk.spans, sender_id
        )


def _merge_and_scan(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in ReceivedRuns(batches, length).merged():
        spans = merge_spans(
            np.vstack([chunk.spans, _find_duplicate_windows(chunk, length)])
        )
        yield pa.record_batch(list(spans.T.copy()), ["doc_id", "start", "end"])


def _find_duplicate_windows(chunk: MergedChunk, length: int) -> np.ndarray:
    """Return the spans of windows that duplicate an earlier window.

    Windows that start ``lead`` bytes before their anchors are equal if the anchors lie in the same
    suffix array interval with an LCP of at least ``length - lead``, and in the same interval with an
    LCP of at least ``lead`` when sorted by their preceding bytes.
    """
    span = anchor_span(length)
    same_core = chunk.shared > length - span
    rows = np.flatnonzero(same_core | np.roll(same_core, -1))
    lcp = chunk.shared[rows]
    doc_id = chunk.doc_id[rows]
    position = chunk.position[rows]

    corpus_order = np.lexsort((position, doc_id))
    corpus_rank = np.empty(len(rows), np.int64)
    corpus_rank[corpus_order] = np.cumsum(
        changes(doc_id[corpus_order]) | changes(position[corpus_order])
    )
    backward_order = np.argsort(matrix_to_strings(chunk.behind[rows]), kind="stable")
    backward_lcp = common_prefix_lengths(chunk.behind[rows[backward_order]])
    backward_rank = np.argsort(backward_order)

    min_lead = np.full(len(rows), span)
    max_lead = np.full(len(rows), -1)
    for lead in range(span):
        matches_previous = lcp >= length - lead
        candidates = np.flatnonzero(matches_previous | np.roll(matches_previous, -1))
        interval = np.cumsum(~matches_previous[candidates])
        backward_interval = np.cumsum(backward_lcp < lead)[backward_rank[candidates]]
        window_id, _ = pd.factorize(interval * (len(rows) + 1) + backward_interval)
        earliest_rank = np.full(len(candidates), len(rows))
        np.minimum.at(earliest_rank, window_id, corpus_rank[candidates])
        duplicates = candidates[corpus_rank[candidates] > earliest_rank[window_id]]
        min_lead[duplicates] = np.minimum(min_lead[duplicates], lead)
        max_lead[duplicates] = lead
    spans = np.column_stack([doc_id, position - max_lead, position - min_lead + length])
    return spans[max_lead >= 0]


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("start") > previous_max_end)
        .withColumn("run", count_if("opens").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _join_spans(rows: DataFrame, spans: DataFrame) -> tuple[DataFrame, Column]:
    """Left-join rows to their spans, returning the result and a column of sorted span arrays."""
    sorted_spans = sort_array(collect_list(struct("start", "end")))
    doc_spans = spans.groupBy("doc_id").agg(sorted_spans.alias("spans"))
    joined = rows.join(
        doc_spans.hint("shuffle_hash"), rows["doc_id"] == doc_spans["doc_id"], "left"
    )
    return joined, coalesce(doc_spans["spans"], array().cast(_SPAN_LIST))


def _remove_spans(content: Column, spans: Column, whole_characters: bool) -> Column:
    """Concatenate the segments of ``content`` that lie outside the spans."""

    def is_char_boundary(offset: Column) -> Column:
        return ~substring(content, offset + 1, 1).between(*_CONTINUATION_BYTES)

    def align_offset(offset: Column, step: int) -> Column:
        candidates = (
            offset + step * distance for distance in range(_LONGEST_CHARACTER)
        )
        boundaries = (
            when(is_char_boundary(candidate), candidate) for candidate in candidates
        )
        return coalesce(*boundaries) if whole_characters else offset

    def extract_segment(start: Column, end: Column) -> Column:
        start = align_offset(start, 1)
        end = align_offset(end, -1)
        return substring(content, start + 1, end - start).cast("string")

    starts = array_prepend(spans["end"], lit(0).cast("long"))
    ends = array_append(spans["start"], F.length(content).cast("long"))
    return array_join(zip_with(starts, ends, extract_segment), "")
