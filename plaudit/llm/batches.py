"""Helpers for the Arrow batches that tasks work on."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Item = TypeVar("Item")

SLICE_BYTES = 2 << 20

# Counted on top of a row's text, so that a slice of empty texts is bounded too.
_ROW_BYTES = 1024


def release_memory() -> None:
    """Hand freed memory back to the system.

    A Python worker serves task after task. Arrow's allocator and the one that NumPy uses would each
    hold on to the most that any of them has ever needed.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``max_bytes`` of ``text``, plus one document."""
    release_memory()
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        for start, end in iter_runs((np.cumsum(sizes) - sizes) // max_bytes):
            yield batch.slice(start, end - start)


def batch_by_weight(
    items: Iterable[Item], weight: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Consecutive items, in lists that end as soon as their weights reach ``limit``."""
    bundle, total = [], 0
    for item in items:
        bundle.append(item)
        total += weight(item)
        if total >= limit:
            yield bundle
            bundle, total = [], 0
    if bundle:
        yield bundle


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; the first does."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """The start and end of each stretch of equal values."""
    return pairwise([*np.flatnonzero(changes(values)).tolist(), len(values)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_bytes_list(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets at which they start and end."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``raw_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """One list per row of a matrix."""
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def byte_counts(texts: pa.Array) -> np.ndarray:
    """How often each of the 256 byte values occurs in each text."""
    data, offsets = to_byte_buffer(texts)
    return np.array(
        [np.bincount(data[a:b], minlength=256) for a, b in pairwise(offsets)]
    )


def logistic(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def mixed(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a bijection of 64-bit words that scatters all their bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class TokenizedTexts(NamedTuple):
    """The words of several texts, in order. Words are what ASCII white space separates."""

    vocabulary: pa.Array
    entry: np.ndarray
    text: np.ndarray
    text_count: int

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten()
        filled = pc.greater(pc.binary_length(words), 0)
        coded = words.filter(filled).dictionary_encode()
        owners = pc.list_parent_indices(split).filter(filled)
        return cls(
            coded.dictionary, coded.indices.to_numpy(), owners.to_numpy(), len(texts)
        )

    def having(self, trait: pa.BooleanArray) -> np.ndarray:
        """Spread a trait of the vocabulary's entries over the words."""
        return trait.to_numpy(zero_copy_only=False)[self.entry]

    def per_text(self, chosen: np.ndarray | slice = slice(None)) -> np.ndarray:
        """How many words, or how many chosen words, each text has."""
        return np.bincount(self.text[chosen], minlength=self.text_count)
