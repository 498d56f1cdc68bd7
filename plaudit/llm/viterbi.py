"""Streaming Viterbi search over the pieces of a SentencePiece vocabulary.

Each character boundary is a lattice node holding the best piece that ends there and a backpointer
to the node where that piece starts. Only nodes within the maximum piece length can still be
extended. Once they share a common ancestor, later input cannot change the pieces before it.

In a unigram model the best piece is the one whose path scores highest. BPE scores are merge ranks,
which are not additive. However, a segmentation matches BPE's if and only if BPE reproduces every
adjacent pair from its concatenated text, so the same search works by allowing only such transitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise
from math import inf

# SentencePiece scores an out-of-vocabulary character this much below its lowest-scoring piece.
UNKNOWN_PENALTY = 10.0

_CACHED_STEPS = 400_000


class _LatticeNode:
    __slots__ = ("before", "piece", "position", "score")

    def __init__(
        self, position: int, piece: str, score: float, before: _LatticeNode | None
    ) -> None:
        self.position = position
        self.piece = piece
        self.score = score
        self.before = before


class Viterbi:
    def __init__(self, scores: Mapping[str, float], by_merges: bool) -> None:
        self.window = max(map(len, scores))
        self._scores = scores
        self._prefixes = {
            piece[:end] for piece in scores for end in range(2, len(piece) + 1)
        }
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._best_step = self._merged_step if by_merges else self._likeliest_step
        self._admitted: dict[str, bool] = {}

    def pieces(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield pieces from a character stream once final. Each unknown character is its own piece."""
        prefixes = self._prefixes
        best_step = self._best_step
        last_node = _LatticeNode(0, "", 0.0, None)
        candidates: list[tuple[str, _LatticeNode]] = []
        next_commit_position = self.window
        for position, character in enumerate(characters, 1):
            candidates = [
                (extended, node)
                for text, node in candidates
                if (extended := text + character) in prefixes
            ]
            candidates.append((character, last_node))
            last_node = best_step(position, candidates)
            if position >= next_commit_position:
                ancestor = _find_common_ancestor({node for _, node in candidates})
                yield from _commit_pieces(ancestor)
                next_commit_position = 2 * position - ancestor.position
        yield from _commit_pieces(last_node)

    def _likeliest_step(
        self, position: int, candidates: list[tuple[str, _LatticeNode]]
    ) -> _LatticeNode:
        best = _LatticeNode(position, "", -inf, None)
        for text, node in candidates:
            fallback_score = self._unknown_score if len(text) == 1 else -inf
            score = node.score + self._scores.get(text, fallback_score)
            if score > best.score:
                best.piece, best.score, best.before = text, score, node
        return best

    def _merged_step(
        self, position: int, candidates: list[tuple[str, _LatticeNode]]
    ) -> _LatticeNode:
        """Take the only valid BPE transition, which is the last character if no longer piece fits."""
        for text, node in candidates[:-1]:
            if text in self._scores:
                is_valid = self._admitted.get(cache_key := f"{node.piece} {text}")
                if is_valid is None:
                    if len(self._admitted) >= _CACHED_STEPS:
                        self._admitted.clear()
                    is_valid = self._admitted[cache_key] = (
                        self._last_merged(node.piece + text) == text
                    )
                if is_valid:
                    return _LatticeNode(position, text, 0.0, node)
        character, node = candidates[-1]
        return _LatticeNode(position, character, 0.0, node)

    def _last_merged(self, text: str) -> str:
        """Apply greedy BPE merges to a short text and return the last piece."""
        parts, get_score = list(text), self._scores.get
        merge_scores = [
            get_score(left + right, -inf) for left, right in pairwise(parts)
        ]
        while (best_score := max(merge_scores, default=-inf)) > -inf:
            index = merge_scores.index(best_score)
            parts[index] += parts.pop(index + 1)
            del merge_scores[index]
            if index:
                merge_scores[index - 1] = get_score(
                    parts[index - 1] + parts[index], -inf
                )
            if index < len(merge_scores):
                merge_scores[index] = get_score(parts[index] + parts[index + 1], -inf)
        return parts[-1]


def _find_common_ancestor(nodes: set[_LatticeNode]) -> _LatticeNode:
    while len(nodes) > 1:
        latest = max(nodes, key=lambda node: node.position)
        nodes.remove(latest)
        nodes.add(latest.before)
    return nodes.pop()


def _commit_pieces(end_node: _LatticeNode) -> list[str]:
    """Return the uncommitted pieces up to a node and clear its backpointer to free the path."""
    pieces, node = [], end_node
    while node.before is not None:
        pieces.append(node.piece)
        node = node.before
    end_node.before = None
    return pieces[::-1]
