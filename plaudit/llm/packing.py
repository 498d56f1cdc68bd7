"""Tokenise a corpus and pack it into training sequences of several context sizes.

Each task tokenises its own documents and packs them one pool at a time (see ``tiers``), so neither
texts nor tokens are shuffled, and the padding per pool is less than the smallest context size.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from plaudit.llm.batches import batch_by_weight, slice_batches
from plaudit.llm.corpus import select_texts
from plaudit.llm.segment_cache import (
    ENCODE_SLICE_BYTES,
    SegmentCache,
    make_worker_loader,
)
from plaudit.llm.tiers import pack_windows, schedule_training_steps

_INT_COLUMNS = (
    "doc_id start length doc_tokens sequence_id offset window step_id rank".split()
)
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INT_COLUMNS), ("token_ids", pa.binary())]
)
_OUTPUT_TOKENS = 500_000
_MIN_POOL_BYTES = 2 << 20

# If encoding this text whole and word by word gives the same ids, the tokenizer drops whitespace.
_PROBE_TEXT = " A word,  it's\ttwo\n\nwords\x0b12\x0c3 -\r\n- é ́x "


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: end-of-document token id, context sizes and ranks per training step."""

    end_id: int
    tiers: tuple[int, ...] = (128, 512, 2048)
    ranks: int = 8
    pool_tokens: int = 8_000_000

    def __post_init__(self) -> None:
        if (
            not self.tiers
            or self.tiers[0] < 1
            or list(self.tiers) != sorted(set(self.tiers))
        ):
            raise ValueError("tiers must be positive and ascending")


def pack_documents(
    docs: DataFrame, tokenizer_path: str, config: PackingConfig
) -> DataFrame:
    """Tokenise and pack documents, returning one row per document piece.

    Every token of every input row belongs to exactly one piece. A piece covers ``length`` of the
    ``doc_tokens`` tokens of ``doc_id``, beginning at ``start``, and stores them in ``token_ids`` as
    little-endian 32-bit integers. It is placed at ``offset`` in sequence ``sequence_id``, which has
    context size ``window`` and is assigned to ``rank`` in training step ``step_id``. Sequence and
    step ids are unique but not consecutive. The layout depends on the input partitioning, but not
    on the row order within a partition.

    A null or empty text yields only the end-of-document token. Duplicate rows and rows with a null
    id are each packed.
    """
    get_encoder = make_worker_loader(
        docs.sparkSession, tokenizer_path, _build_text_encoder
    )

    def tokenise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in slice_batches(batches, ENCODE_SLICE_BYTES):
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), get_encoder()(batch["text"])
            ):
                yield doc_id, np.append(ids.values, np.int32(config.end_id))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 32
        sequence_ids = count(first_id)
        step_ids = count(first_id)
        for pool in batch_by_weight(
            tokenise_batches(batches), _pool_weight, config.pool_tokens
        ):
            pieces = _pack_pool(pool, config, sequence_ids, step_ids)
            for rows in batch_by_weight(
                pieces, lambda piece: piece["length"] + 50, _OUTPUT_TOKENS
            ):
                yield pa.RecordBatch.from_pylist(rows, _PIECE_SCHEMA)
            pool.clear()

    schema = ", ".join(
        [*(f"{name} BIGINT" for name in _INT_COLUMNS), "token_ids BINARY"]
    )
    texts = select_texts(docs, _MIN_POOL_BYTES).sortWithinPartitions("doc_id", "text")
    return texts.mapInArrow(pack_partition, schema)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with ``token_ids`` and piece ``lengths`` for attention masking."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "token_ids")))
    per_sequence = pieces.groupBy("sequence_id", "window", "step_id", "rank")
    sequences = per_sequence.agg(sorted_pieces.alias("pieces"))
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    columns = {"lengths": col("pieces.length"), "token_ids": token_ids}
    return sequences.withColumns(columns).drop("pieces")


def _pool_weight(document: tuple[int, np.ndarray]) -> int:
    """Return the document's token count plus a fixed memory overhead, measured in tokens."""
    return len(document[1]) + 100


def _pack_pool(
    pool: Sequence[tuple[int, np.ndarray]],
    config: PackingConfig,
    sequence_ids: Iterator[int],
    step_ids: Iterator[int],
) -> Iterator[dict]:
    windows = pack_windows([len(ids) for _, ids in pool], config.tiers)
    for step, step_id in zip(
        schedule_training_steps(windows, config.tiers, config.ranks), step_ids
    ):
        for (rank, window), sequence_id in zip(step, sequence_ids):
            offset = 0
            for length, doc_index, start in window.pieces:
                doc_id, ids = pool[doc_index]
                yield {
                    "doc_id": doc_id,
                    "start": start,
                    "length": length,
                    "doc_tokens": len(ids),
                    "sequence_id": sequence_id,
                    "offset": offset,
                    "window": window.size,
                    "step_id": step_id,
                    "rank": rank,
                    "token_ids": ids[start : start + length].astype("<u4").tobytes(),
                }
                offset += length


def _build_text_encoder(definition: bytes) -> Callable[[pa.Array], pa.ListArray]:
    """Build a cached per-word encoder if the tokenizer drops whitespace, else a per-text encoder."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    if encode([_PROBE_TEXT])[0] != sum(encode(_PROBE_TEXT.split()), []):
        return lambda texts: pa.array(
            [encode([text])[0] for text in texts.to_pylist()], pa.list_(pa.int32())
        )
    cache = SegmentCache(encode)
    return lambda texts: cache.ids_of(pc.ascii_split_whitespace(texts))
