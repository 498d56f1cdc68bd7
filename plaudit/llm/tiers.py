"""Pack a pool of documents into context windows of several sizes, using only their lengths.

Based on Yao et al., "Hierarchical Balance Packing".
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import batched, pairwise
from operator import attrgetter
from typing import NamedTuple

_length = attrgetter("length")
_gap = attrgetter("gap")


class DocumentSegment(NamedTuple):
    """A slice of ``length`` tokens at offset ``start`` of the document with pool index ``document``."""

    length: int
    document: int
    start: int

    def cut(self, offset: int) -> tuple[DocumentSegment, DocumentSegment]:
        return self._replace(length=offset), DocumentSegment(
            self.length - offset, self.document, self.start + offset
        )


@dataclass
class ContextWindow:
    size: int
    gap: int
    pieces: list[DocumentSegment] = field(default_factory=list)

    def add(self, piece: DocumentSegment) -> None:
        self.pieces.append(piece)
        self.gap -= piece.length

    def attention_cost(self) -> int:
        return sum(segment.length**2 for segment in self.pieces)


def pack_windows(lengths: Sequence[int], tiers: Sequence[int]) -> list[ContextWindow]:
    """Pack every token exactly once. At most one window, in the shortest tier, is not full.

    Each document goes to the shortest tier that fits it. A document exceeding the longest tier is
    split into full windows, and its remainder is assigned the same way. Tiers are packed from longest
    to shortest using best-fit decreasing. Gaps are filled from the shorter tiers, with whole
    documents where possible and by splitting documents otherwise.
    """
    pending = sorted(
        DocumentSegment(length, doc_index, 0)
        for doc_index, length in enumerate(lengths)
    )
    windows = []
    for shorter_size, size in reversed(list(pairwise([0, *tiers]))):
        windows += _split_oversized_segments(pending, size)
        packed = _pack_best_fit(_pop_longer_segments(pending, shorter_size), size)
        for window in packed:
            while num_fitting := bisect_right(pending, window.gap, key=_length):
                window.add(pending.pop(num_fitting - 1))
        windows += _fill_window_gaps(packed, pending)
        if shorter_size and windows and windows[-1].gap:
            pending = sorted(windows.pop().pieces)
    return windows + _pack_best_fit(pending, tiers[0])


def schedule_training_steps(
    windows: Sequence[ContextWindow], tiers: Sequence[int], ranks: int
) -> Iterator[list]:
    """Yield training steps, each a list of (rank, window), with the load balanced across ranks.

    A step uses windows from one tier, with a per-rank token budget equal to the longest tier.
    Windows with similar attention cost share a step and are assigned to ranks in zigzag order.
    """
    rank_order = [*range(ranks), *reversed(range(ranks))]
    for size in tiers:
        by_cost = sorted(
            (window for window in windows if window.size == size),
            key=ContextWindow.attention_cost,
        )
        for group in batched(by_cost, ranks * (tiers[-1] // size)):
            yield [
                (rank_order[i % len(rank_order)], window)
                for i, window in enumerate(group)
            ]


def _pop_longer_segments(
    pending: list[DocumentSegment], length: int
) -> list[DocumentSegment]:
    split = bisect_right(pending, length, key=_length)
    longer_segments, pending[split:] = pending[split:], []
    return longer_segments


def _split_oversized_segments(
    pending: list[DocumentSegment], size: int
) -> Iterator[ContextWindow]:
    for segment in _pop_longer_segments(pending, size):
        while segment.length > size:
            head, segment = segment.cut(size)
            yield ContextWindow(size, 0, [head])
        insort(pending, segment)


def _pack_best_fit(
    segments: Sequence[DocumentSegment], size: int
) -> list[ContextWindow]:
    windows: list[ContextWindow] = []
    for segment in reversed(segments):
        best_index = bisect_left(windows, segment.length, key=_gap)
        window = (
            windows.pop(best_index)
            if best_index < len(windows)
            else ContextWindow(size, size)
        )
        window.add(segment)
        insort(windows, window, key=_gap)
    return windows


def _fill_window_gaps(
    windows: Sequence[ContextWindow], pending: list[DocumentSegment]
) -> Iterator[ContextWindow]:
    """Fill the gaps, splitting as few segments as possible. Only the last window may keep a gap.

    When no shorter segments remain, the emptiest window is dropped and its segments redistributed.
    """
    queue = deque(sorted(windows, key=_gap))
    remainder = None
    while queue:
        window = queue.popleft()
        while window.gap and (remainder or pending or queue):
            if not remainder and not pending:
                pending += sorted(queue.pop().pieces)
            segment = remainder or pending.pop()
            remainder = None
            if segment.length > window.gap:
                segment, remainder = segment.cut(window.gap)
            window.add(segment)
        yield window
    if remainder:
        insort(pending, remainder)
