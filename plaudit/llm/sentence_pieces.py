"""Encode texts to SentencePiece token ids and decode them again, without a shuffle.

All search paths in ``viterbi`` must converge between two bytes that are never adjacent in any
piece. These boundaries are found for a whole batch at once, and each distinct segment between them
is searched once per worker.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from plaudit.llm.batches import from_byte_buffer, to_byte_buffer, slice_batches
from plaudit.llm.corpus import select_texts
from plaudit.llm.segment_cache import (
    ENCODE_SLICE_BYTES,
    SegmentCache,
    make_worker_loader,
)
from plaudit.llm.viterbi import Viterbi

SPACE_MARK = "▁"

# Replaces the space marker in the byte adjacency table, where a single byte is more selective.
_SPACE = b" "


class SentencePieceModel:
    """A unigram or BPE model with byte fallback, which lets it encode any text."""

    def __init__(self, content: bytes) -> None:
        model = sentencepiece_model_pb2.ModelProto.FromString(content)
        piece_types = model.SentencePiece
        spec = model.trainer_spec
        if spec.model_type not in (spec.UNIGRAM, spec.BPE) or not spec.byte_fallback:
            raise ValueError(
                "only unigram and BPE models with byte fallback are supported"
            )
        if any(
            entry.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for entry in model.pieces
        ):
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )

        self._ids = {}
        self._byte_ids = {}
        scores = {}
        id_to_bytes = []
        self._side_by_side = np.zeros((256, 256), bool)
        self._side_by_side[:, 0x80:0xC0] = True
        for piece_id, entry in enumerate(model.pieces):
            piece_bytes = b""
            if entry.type == piece_types.BYTE:
                piece_bytes = bytes.fromhex(entry.piece[3:5])
                self._byte_ids[piece_bytes[0]] = piece_id
            elif entry.type == piece_types.NORMAL:
                piece_bytes = entry.piece.encode().replace(SPACE_MARK.encode(), _SPACE)
                self._ids[entry.piece], scores[entry.piece] = [piece_id], entry.score
                self._side_by_side[list(piece_bytes[:-1]), list(piece_bytes[1:])] = True
            id_to_bytes.append(piece_bytes)

        self._spellings = pa.array(id_to_bytes, pa.binary())
        self._opening = _SPACE if model.normalizer_spec.add_dummy_prefix else b""
        self._normalise = SentencePieceProcessor(model_proto=content).normalize
        self._search = Viterbi(scores, by_merges=spec.model_type == spec.BPE)
        self._cache = SegmentCache(
            lambda segments: [self._searched(segment) for segment in segments]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalised = [
            self._normalise(text).replace(SPACE_MARK.encode(), _SPACE) if text else b""
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        data, offsets = to_byte_buffer(pa.array(normalised, pa.binary()))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._side_by_side.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segment_offsets = boundaries.searchsorted(offsets).astype(np.int32)
        return self._cache.ids_of(
            pa.ListArray.from_arrays(
                segment_offsets, from_byte_buffer(data, boundaries)
            )
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        data, offsets = to_byte_buffer(self._spellings.take(ids.flatten()))
        token_offsets = ids.offsets.to_numpy()
        raw_texts = from_byte_buffer(
            data, offsets[token_offsets - token_offsets[0]]
        ).to_pylist()
        return [
            text.removeprefix(self._opening).decode(errors="replace")
            for text in raw_texts
        ]

    def _searched(self, segment: str) -> list[int]:
        ids = []
        for piece in self._search.pieces(segment.replace(" ", SPACE_MARK)):
            ids += self._ids.get(piece) or [
                self._byte_ids[byte] for byte in piece.encode()
            ]
        return ids


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode each row's full text, returning ``doc_id``, ``token_ids`` and ``round_trip``.

    ``round_trip`` is true if the ids decode to exactly the original text. They do unless the model
    normalises the text or it contains U+2581, which SentencePiece treats as a space. Null and empty
    texts produce no tokens. Duplicate rows and rows with a null id are each encoded.
    """
    get_model = make_worker_loader(docs.sparkSession, model_path, SentencePieceModel)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, ENCODE_SLICE_BYTES):
            ids = get_model().encode(batch["text"])
            round_trip = pc.equal(get_model().decode(ids), batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "token_ids": ids, "round_trip": round_trip}
            )

    schema = "doc_id BIGINT, token_ids ARRAY<INT>, round_trip BOOLEAN"
    return select_texts(docs).mapInArrow(encode_partition, schema)


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``text``.

    Null lists, null ids and control ids decode to empty strings, and invalid UTF-8 bytes become
    replacement characters. An out-of-vocabulary id raises an error, since it must come from a
    different model.
    """
    get_model = make_worker_loader(encoded.sparkSession, model_path, SentencePieceModel)

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return pa.array(get_model().decode(ids), pa.string())

    ids = coalesce(col("token_ids").cast("ARRAY<INT>"), array())
    return encoded.select("doc_id", decode_ids(ids).alias("text"))
