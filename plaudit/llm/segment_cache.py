"""Cache token ids so that each distinct word is tokenised once per Python worker."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import batched
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Built = TypeVar("Built")

CACHE_BYTES = 64 << 20
ENCODE_SLICE_BYTES = 6 << 20

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_SEGMENTS_PER_CALL = 2_048


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def make_worker_loader(
    spark: SparkSession, path: str, factory: Callable[[bytes], Built]
) -> Callable[[], Built]:
    """Return a loader that lazily calls ``factory`` on the contents of a local vocabulary file.

    The file is broadcast, so executors need no local copy. Workers reuse a broadcast value across
    tasks, so the instance stored in it, and anything that instance has cached, is reused too.
    """
    broadcast = spark.sparkContext.broadcast({"content": Path(path).read_bytes()})

    def get_or_create() -> Built:
        worker_state = broadcast.value
        if "built" not in worker_state:
            worker_state["built"] = factory(worker_state["content"])
        return worker_state["built"]

    return get_or_create


class SegmentCache:
    """A token id cache for text segments that can be encoded independently of their neighbours.

    The cache is cleared once it exceeds ``max_bytes``, which affects performance but not results.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], list[list[int]]],
        max_bytes: int = CACHE_BYTES,
    ) -> None:
        self._encode, self._max_bytes = encode, max_bytes
        self._clear()

    def ids_of(self, texts: pa.ListArray) -> pa.ListArray:
        """Return the concatenated token ids for each list of segments."""
        if self._segments.nbytes + self._ids.nbytes > self._max_bytes:
            self._clear()
        dict_encoded = texts.flatten().cast(pa.string()).dictionary_encode()
        dict_indices = pc.index_in(self._segments, dict_encoded.dictionary)
        cache_indices = pc.inverse_permutation(
            dict_indices, max_index=len(dict_encoded.dictionary)
        )[:-1]
        cache_indices = pc.replace_with_mask(
            cache_indices,
            cache_indices.is_null(),
            self._add(dict_encoded.dictionary.filter(cache_indices.is_null())),
        )
        ids = self._ids.take(cache_indices).take(dict_encoded.indices)
        segment_offsets = pc.subtract(texts.offsets, texts.offsets[0])
        return pa.ListArray.from_arrays(ids.offsets.take(segment_offsets), ids.values)

    def _add(self, segments: pa.Array) -> pa.Array:
        """Encode and cache new segments, and return their cache indices."""
        start_index = len(self._segments)
        batches = batched(segments.to_pylist(), _SEGMENTS_PER_CALL)
        ids = [
            pa.array(self._encode(list(batch)), _TOKEN_IDS_TYPE) for batch in batches
        ]
        self._segments = pa.concat_arrays([self._segments, segments])
        self._ids = pa.concat_arrays([self._ids, *ids])
        return pa.array(range(start_index, len(self._segments)), pa.int32())

    def _clear(self) -> None:
        self._segments, self._ids = pa.array([], pa.string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )
