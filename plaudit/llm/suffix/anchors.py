"""Select the suffixes that must be sorted to find every duplicate window.

Each window of ``length`` bytes selects an *anchor* (a minimizer) among its first ``span`` positions
based only on its content, so equal windows select the same one. Adjacent windows usually share an
anchor, so only one suffix is sorted per roughly ``span / 2`` windows. Two windows are equal if and
only if their anchored suffixes match up to the window end and the bytes preceding their anchors
match back to the window start.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from plaudit.llm.batches import (
    batch_by_weight,
    changes,
    lengths_to_offsets,
    slice_batches,
)

_CHUNK_BYTES = 128 << 10
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def anchor_span(length: int) -> int:
    return max(1, length * 4 // 5)


def matrix_to_strings(matrix: np.ndarray) -> np.ndarray:
    """Convert the rows of a zero-padded byte matrix to strings that NumPy can sort and search."""
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}")[:, 0]


def strings_to_matrix(strings: Sequence[bytes], width: int) -> np.ndarray:
    return np.array(strings, f"S{width}").view(np.uint8).reshape(-1, width)


def common_prefix_lengths(matrix: np.ndarray) -> np.ndarray:
    """Return each null-terminated row's longest common prefix (LCP) length with the previous row."""
    lcp = np.zeros(len(matrix), np.int64)
    lcp[1:] = ((matrix[1:] != matrix[:-1]) | (matrix[1:] == 0)).argmax(axis=1)
    return lcp


def prefix_mask(counts: np.ndarray, width: int) -> np.ndarray:
    """Build a mask whose rows are true in their first ``counts`` columns."""
    return np.tri(width + 1, width, -1, bool).take(counts, axis=0)


@dataclass(frozen=True)
class Suffixes:
    """A batch of anchors and the bytes covered by their windows.

    Each ``context`` row stores the suffix in ``length + 1`` columns, followed by the bytes preceding
    the anchor in reverse order. Bytes are incremented by one, which cannot overflow for UTF-8, so
    that zero can terminate both parts.
    """

    length: int
    context: np.ndarray
    doc_id: np.ndarray
    position: np.ndarray

    def __len__(self) -> int:
        return len(self.doc_id)

    def __getitem__(self, rows: np.ndarray | slice) -> Suffixes:
        return Suffixes(
            self.length, self.context[rows], self.doc_id[rows], self.position[rows]
        )

    @staticmethod
    def joined(parts: Sequence[Suffixes]) -> Suffixes:
        columns = zip(*((part.context, part.doc_id, part.position) for part in parts))
        return Suffixes(parts[0].length, *map(np.concatenate, columns))

    @property
    def ahead(self) -> np.ndarray:
        return self.context[:, : self.length + 1]

    @property
    def behind(self) -> np.ndarray:
        return self.context[:, self.length + 1 :]

    def cores(self, span: int) -> np.ndarray:
        """Return the prefix of each suffix that lies in every window that could select its anchor."""
        return matrix_to_strings(self.ahead[:, : self.length - span + 1])

    def covered(self) -> np.ndarray:
        """Return the (doc_id, start, end) byte range covered by each anchor's windows."""
        start = self.position - (self.behind == 0).argmax(axis=1)
        end = self.position + (self.ahead == 0).argmax(axis=1)
        return np.column_stack([self.doc_id, start, end])

    def narrowed(self, span: int) -> Suffixes:
        """Re-anchor the same windows for a ``span`` that is at least half the current one.

        Windows whose anchor falls outside the new span get a new anchor ``span`` bytes earlier.
        """
        in_span = self[self.ahead[:, self.length - span] != 0]
        in_span.behind[:, span - 1 :] = 0
        outside = self[self.behind[:, span - 1] != 0]
        shifted = Suffixes(
            self.length,
            np.zeros_like(outside.context),
            outside.doc_id,
            outside.position - span,
        )
        shifted.ahead[:, :span] = outside.behind[:, span - 1 :: -1]
        shifted.ahead[:, span:-1] = outside.ahead[:, : self.length - span]
        shifted.behind[:, :-span] = outside.behind[:, span:]
        return Suffixes.joined([in_span, shifted])


def anchored_suffixes(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[Suffixes]:
    """Yield bounded batches of suffixes that represent every window of the texts exactly once."""
    for chunk_batch in batch_by_weight(
        _iter_chunks(batches, length), lambda chunk: len(chunk[2]), _CHUNK_BYTES
    ):
        doc_ids, starts, chunks = zip(*chunk_batch)
        yield _build_anchored_suffixes(
            np.array(doc_ids), np.array(starts), chunks, length
        )


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[tuple[int, int, bytes]]:
    """Split long texts so that each window is fully contained in exactly one chunk."""
    for batch in slice_batches(batches):
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        for doc_id, text in zip(batch["doc_id"].to_pylist(), texts):
            for start in range(0, len(text) - length + 1, _CHUNK_BYTES):
                yield doc_id, start, text[start : start + _CHUNK_BYTES + length - 1]


def _build_anchored_suffixes(
    doc_ids: np.ndarray, starts: np.ndarray, chunks: Sequence[bytes], length: int
) -> Suffixes:
    span = anchor_span(length)
    sizes = np.array([len(chunk) for chunk in chunks])
    offsets = lengths_to_offsets(sizes)
    padded = (
        np.frombuffer(b"".join([bytes(span), *chunks, bytes(length + 8)]), np.uint8) + 1
    )
    data = padded[span:]

    minimizers = _select_minimizers(data, offsets[-1], span, min(8, length - span + 1))
    minimizers[(offsets[1:, None] - np.arange(1, length)).ravel()] = -1
    first_window = np.flatnonzero(changes(minimizers))
    last_window = np.append(first_window[1:], len(minimizers)) - 1
    is_valid = minimizers[first_window] >= 0
    first_window = first_window[is_valid]
    last_window = last_window[is_valid]
    anchor = minimizers[first_window]

    ahead = sliding_window_view(data, length + 1)[anchor]
    ahead *= prefix_mask(last_window + length - anchor, length + 1)
    behind = sliding_window_view(padded[::-1].copy(), span)[len(data) - anchor]
    behind *= prefix_mask(anchor - first_window, span)
    chunk_index = np.searchsorted(offsets, anchor, side="right") - 1
    position = anchor - offsets[chunk_index] + starts[chunk_index]
    return Suffixes(length, np.hstack([ahead, behind]), doc_ids[chunk_index], position)


def _select_minimizers(
    data: np.ndarray, num_windows: int, span: int, ngram_size: int
) -> np.ndarray:
    """Return the leftmost position with the lowest n-gram hash among each window's first ``span``."""
    count = num_windows + span - 1
    ngrams = np.ndarray(count, "<u8", data, strides=(1,)) & np.uint64(
        256**ngram_size - 1
    )
    min_keys = (ngrams * _HASH_MULTIPLIER) & ~_POSITION_MASK | np.arange(
        count, dtype=np.uint64
    )
    width = 1
    while width < span:
        step = min(width, span - width)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        width += step
    return (min_keys & _POSITION_MASK).view(np.int64)
