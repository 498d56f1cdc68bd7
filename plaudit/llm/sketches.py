"""Word shingles, similarity sketches and LSH band keys for finding near-duplicate documents.

The sketch algorithm is from Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching".
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

from plaudit.llm.batches import mixed

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """The near-duplicate similarity threshold and the LSH settings for finding candidate pairs.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle. The number of bands is chosen so that a pair
    exactly at the threshold shares no band with probability at most ``miss_rate``; the false
    negative rate is far lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold_pct: int = 80
    band_rows: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold_pct <= 100:
            raise ValueError(
                "shingles need a word, and the threshold must be 1 to 100 percent"
            )

    @property
    def bands(self) -> int:
        match_prob = (self.threshold_pct / 100) ** self.band_rows
        return (
            1
            if match_prob == 1
            else math.ceil(math.log(self.miss_rate) / math.log1p(-match_prob))
        )

    def holds(self, intersection_size, left_size, right_size):
        """Check if the Jaccard similarity meets the threshold. Accepts numbers, arrays or columns."""
        return 100 * intersection_size >= self.threshold_pct * (
            left_size + right_size - intersection_size
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of the text's distinct shingles."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        hashes = word_hashes
        for offset in range(1, min(self.shingle_words, len(word_hashes))):
            hashes = mixed(hashes[:-1]) + word_hashes[offset:]
        hashes = np.sort(hashes)
        return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])

    def band_keys(self, hash_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one row of LSH band keys per set of hashes. Different bands get different keys."""
        sketches = sketch(hash_sets, self.bands * self.band_rows).reshape(
            -1, self.band_rows, self.bands
        )
        keys = mixed(np.arange(self.bands, dtype=np.uint64))
        for row in range(self.band_rows):
            keys = mixed(keys ^ sketches[:, row])
        return keys.view(np.int64)


def sketch(hash_sets: Sequence[np.ndarray], bins: int) -> np.ndarray:
    """Compute similarity sketches, returning one row per set.

    The probability that two rows match in a bin equals the Jaccard similarity of their sets.

    Each round hashes every element to a bin and a value, and a bin keeps the minimum value from the
    first round that hits it. A set is finished once all its bins are filled, which takes a single
    round for a large set. After ``bins`` rounds, each further round assigns all elements to one
    specific bin, so even a single-element set fills every bin.
    """
    sizes = np.array([len(elements) for elements in hash_sets])
    sketches = np.full((len(hash_sets), bins), _EMPTY_BIN, np.uint64)
    elements, set_indices = np.concatenate(hash_sets), np.repeat(
        np.arange(len(hash_sets)), sizes
    )
    unfinished = sizes > 0
    for round_index, salt in enumerate(
        mixed(np.arange(1, 2 * bins + 1, dtype=np.uint64))
    ):
        if not len(elements):
            break
        hashes = mixed(elements ^ salt)
        bin_indices = (
            ((hashes >> 40) * bins >> 24).view(np.int64)
            if round_index < bins
            else round_index - bins
        )
        values = hashes & np.uint64(2**40 - 1) | np.uint64(round_index << 40)
        np.minimum.at(sketches.reshape(-1), set_indices * bins + bin_indices, values)
        unfinished[unfinished] = (sketches[unfinished] == _EMPTY_BIN).any(axis=1)
        pending = unfinished[set_indices]
        elements, set_indices = elements[pending], set_indices[pending]
    return sketches
