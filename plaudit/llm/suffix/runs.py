"""Sorted runs of suffixes, front-coded for the shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from plaudit.llm.batches import (
    changes,
    mixed,
    lengths_to_offsets,
    release_memory,
    iter_runs,
)
from plaudit.llm.suffix.anchors import (
    Suffixes,
    anchor_span,
    strings_to_matrix,
    matrix_to_strings,
    common_prefix_lengths,
    prefix_mask,
)
from plaudit.llm.suffix.loser_tree import merge_runs_in_batches

# A shuffle block holds either a run or known duplicate spans; `task` is its target partition.
SHUFFLE_BLOCK_SCHEMA = (
    "task INT, tails BINARY, behind BINARY, numbers BINARY, spans BINARY"
)
_PAYLOAD_COLUMNS = ("tails", "behind", "numbers", "spans")
_BLOCK_ARROW_SCHEMA = pa.schema(
    {"task": pa.int32(), **dict.fromkeys(_PAYLOAD_COLUMNS, pa.binary())}
)
_BLOCKS_PER_BATCH = 16
_COMPARE_BATCH_ROWS = 4_096
_MERGE_BATCH_ROWS = 16_384
_SPLIT_BYTES = 1_024
_GOLDEN_RATIO = (5**0.5 - 1) / 2

EMPTY_SPANS = np.empty((0, 3), np.int64)


@dataclass(frozen=True)
class Exchange:
    """One shuffle level of the sort: each group of ``width`` adjacent buckets shares as many tasks."""

    buckets: int
    width: int

    def task_of(
        self, bucket: np.ndarray, sender_id: int, run_index: int = 0
    ) -> np.ndarray:
        """Assign adjacent senders to adjacent tasks, spreading each sender's runs evenly."""
        first_task = bucket // self.width * self.width
        num_tasks = np.minimum(self.width, self.buckets - first_task)
        return (
            first_task
            + (sender_id + (run_index * _GOLDEN_RATIO * num_tasks).astype(np.int64))
            % num_tasks
        )

    def parcels(
        self,
        suffixes: Suffixes,
        bucket: np.ndarray,
        spans: np.ndarray,
        sender_id: int,
        run_index: int = 0,
    ) -> Iterator[pa.RecordBatch]:
        """Sort suffixes and partition them into one run per receiving task.

        Only the earliest anchor for each context is shuffled. The other anchors' windows are known
        duplicates and are sent as spans, so a task receives a hot passage only once per run.
        """
        task = self.task_of(bucket, sender_id, run_index)
        contexts = matrix_to_strings(suffixes.context)
        order = np.lexsort((suffixes.position, suffixes.doc_id, contexts, task))
        is_distinct = np.ones(len(order), bool)
        for start in range(1, len(order), _COMPARE_BATCH_ROWS):
            neighbours = contexts[order[start - 1 : start + _COMPARE_BATCH_ROWS]]
            is_distinct[start : start + _COMPARE_BATCH_ROWS] = (
                neighbours[1:] != neighbours[:-1]
            )
        is_new_position = changes(suffixes.doc_id[order]) | changes(
            suffixes.position[order]
        )
        spans = merge_spans(
            np.vstack(
                [spans, suffixes[order[~is_distinct & is_new_position]].covered()]
            )
        )
        order = order[is_distinct]

        run_blocks = (
            {"task": task[order[start]], **_front_encode(suffixes[rows], bucket[rows])}
            for start, end in iter_runs(task[order])
            for rows in [order[start:end]]
        )
        span_task = mixed(spans[:1, 0].view(np.uint64)) % self.buckets
        span_blocks = [
            {"task": task_id, "spans": _packed(spans)} for task_id in span_task.tolist()
        ]
        for blocks in batched(chain(run_blocks, span_blocks), _BLOCKS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(blocks), _BLOCK_ARROW_SCHEMA)


@dataclass(frozen=True)
class MergedChunk:
    """A chunk of the suffix array with its common prefix lengths and known duplicate spans."""

    ahead: list[bytes]
    shared: np.ndarray
    behind: np.ndarray
    doc_id: np.ndarray
    position: np.ndarray
    bucket: np.ndarray
    spans: np.ndarray

    def suffixes(self, length: int) -> Suffixes:
        context = np.hstack([strings_to_matrix(self.ahead, length + 1), self.behind])
        return Suffixes(length, context, self.doc_id, self.position)


class ReceivedRuns:
    """A task's shuffle input, kept front-coded and decoded one chunk at a time."""

    def __init__(self, batches: Iterable[pa.RecordBatch], length: int) -> None:
        release_memory()
        self._length = length
        self._runs = []
        self._spans = [EMPTY_SPANS]
        behind = bytearray()
        metadata = bytearray()
        run_sizes = []
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            if block["spans"] is not None:
                self._spans.append(_unpack_integers(block["spans"], 3))
                continue
            columns = _unpack_integers(block["numbers"], 4)
            lcp = memoryview(columns[:, 0].astype(np.int32))
            self._runs.append(
                zip(lcp, _iter_strings(zstandard.decompress(block["tails"])))
            )
            behind += zstandard.decompress(block["behind"])
            metadata += columns[:, 1:].tobytes()
            run_sizes.append(len(columns))

        self._next_row = lengths_to_offsets(run_sizes)[:-1]
        self._numbers = np.frombuffer(metadata, "<i8").reshape(-1, 3)
        self._starts = np.append(
            0, np.flatnonzero(np.frombuffer(behind, np.uint8) == 0) + 1
        )
        behind += bytes(anchor_span(length))
        self._behind = sliding_window_view(
            np.frombuffer(behind, np.uint8), anchor_span(length)
        )

    def merged(self, batch_size: int = _MERGE_BATCH_ROWS) -> Iterator[MergedChunk]:
        """Yield chunks of about ``batch_size`` suffixes, keeping equal windows in the same chunk.

        The windows of a suffix with ``lead`` bytes before its anchor can only match those of
        suffixes that share a prefix of at least ``length - lead`` bytes with it.
        """
        ahead = []
        lcp = np.empty(0, np.int64)
        rows = np.empty(0, np.int64)
        for strings, batch_lcp, source_runs in merge_runs_in_batches(
            self._runs, batch_size
        ):
            max_lead = np.maximum.accumulate(self._leads(rows))
            for split in (
                np.flatnonzero(lcp[1:] < self._length - max_lead[:-1])[-1:] + 1
            ):
                yield self._stretch(
                    ahead[:split], lcp[:split], rows[:split], EMPTY_SPANS
                )
                ahead = ahead[split:]
                lcp = np.append(0, lcp[split + 1 :])
                rows = rows[split:]
            ahead += strings
            lcp = np.append(lcp, np.array(batch_lcp, np.int64))
            rows = np.append(rows, self._take_rows(np.array(source_runs, np.int64)))
        yield self._stretch(ahead, lcp, rows, np.vstack(self._spans))

    def _take_rows(self, source_runs: np.ndarray) -> np.ndarray:
        """Return the next row index for each entry in ``source_runs``, advancing that run's cursor."""
        counts = np.bincount(source_runs, minlength=len(self._runs))
        shifts = np.repeat(self._next_row - lengths_to_offsets(counts)[:-1], counts)
        rows = np.empty_like(source_runs)
        rows[np.argsort(source_runs, kind="stable")] = (
            np.arange(len(source_runs)) + shifts
        )
        self._next_row += counts
        return rows

    def _leads(self, rows: np.ndarray) -> np.ndarray:
        return self._starts[rows + 1] - self._starts[rows] - 1

    def _stretch(
        self, ahead: list[bytes], lcp: np.ndarray, rows: np.ndarray, spans: np.ndarray
    ) -> MergedChunk:
        behind = self._behind[self._starts[rows]]
        behind *= prefix_mask(self._leads(rows), behind.shape[1])
        return MergedChunk(ahead, lcp, behind, *self._numbers[rows].T, spans)


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent (doc_id, start, end) spans."""
    doc_id, start, end = spans[np.lexsort((spans[:, 1], spans[:, 0]))].T
    doc_offset = np.cumsum(changes(doc_id)) << 32
    is_new_group = np.ones(len(spans), bool)
    is_new_group[1:] = (doc_offset + start)[1:] > np.maximum.accumulate(
        doc_offset + end
    )[:-1]
    group_starts = np.flatnonzero(is_new_group)
    return np.column_stack(
        [
            doc_id[group_starts],
            start[group_starts],
            np.maximum.reduceat(end, group_starts),
        ]
    )


def _front_encode(run: Suffixes, bucket: np.ndarray) -> dict[str, bytes]:
    lcp = common_prefix_lengths(run.ahead)
    return {
        "tails": _encode_null_terminated(run.ahead, lcp),
        "behind": _encode_null_terminated(run.behind, np.zeros_like(lcp)),
        "numbers": _packed(np.column_stack([lcp, run.doc_id, run.position, bucket])),
    }


def _encode_null_terminated(matrix: np.ndarray, prefix_lengths: np.ndarray) -> bytes:
    """Compress the rows as null-terminated strings, omitting their first ``prefix_lengths`` bytes."""
    width = matrix.shape[1]
    mask = prefix_mask((matrix == 0).argmax(axis=1) + 1, width) & ~prefix_mask(
        prefix_lengths, width
    )
    return zstandard.compress(matrix[mask].tobytes(), 1)


def _iter_strings(data: bytes) -> Iterator[bytes]:
    """Iterate over the null-terminated strings in ``data``, materialising only a few at a time."""
    start = 0
    while start < len(data):
        end = data.index(0, min(start + _SPLIT_BYTES, len(data) - 1))
        yield from data[start:end].split(b"\0")
        start = end + 1


def _packed(values: np.ndarray) -> bytes:
    """Compress rows of integers in byte-plane order, since most planes are constant."""
    return zstandard.compress(values.astype("<i8").view(np.uint8).T.tobytes(), 1)


def _unpack_integers(data: bytes, num_columns: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(
        8 * num_columns, -1
    )
    return np.ascontiguousarray(planes.T).view("<i8")
