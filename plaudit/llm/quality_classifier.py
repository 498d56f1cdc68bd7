"""Score document quality with a byte-level convolutional network applied to the full text.

No tokenizer or vocabulary is required. The network has a few thousand weights and is trained on a
bounded sample; scoring is a single pass over the corpus without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plaudit.llm.batches import to_bytes_list, slice_batches
from plaudit.llm.byte_network import CHUNK_BYTES, ByteNetwork, split_into_chunks
from plaudit.llm.corpus import sample_labelled_docs, select_texts


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Sample size limits and training hyperparameters for the quality network.

    At most ``max_documents`` labelled documents are sampled. Long documents are downsampled to
    ``max_chunks`` evenly spaced chunks. Neither limit applies to scoring.
    """

    max_documents: int = 5_000
    max_chunks: int = 24
    steps: int = 600
    batch_size: int = 32
    seed: int = 7


def train_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> ByteNetwork:
    """Train the network on documents whose ``labels.quality`` is 1 (good) or 0 (bad).

    Null and conflicting labels are ignored, and identical texts are deduplicated. If there are no
    labels, the network scores every document 0.5.
    """

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            chunks = [
                _sample_chunks(text, config.max_chunks)
                for text in to_bytes_list(batch["text"])
            ]
            yield batch.select(["label"]).append_column("chunks", pa.array(chunks))

    examples = sample_labelled_docs(
        docs, labels, "quality", config.max_documents, config.seed
    )
    table = examples.mapInArrow(chunk_partition, "label INT, chunks BINARY").toArrow()
    table = table.sort_by([("chunks", "ascending"), ("label", "ascending")])
    documents = [
        np.frombuffer(chunks, np.uint8).reshape(-1, CHUNK_BYTES)
        for chunks in to_bytes_list(table["chunks"])
    ]
    return ByteNetwork.fit(
        documents,
        table["label"].to_numpy(),
        config.steps,
        config.batch_size,
        config.seed,
    )


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its full text is good.

    A null or empty text is scored as one chunk of padding. Duplicate rows and rows with a null id
    are scored like any other row.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            scores = network.probabilities(
                [split_into_chunks(text) for text in to_bytes_list(batch["text"])]
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return select_texts(docs).mapInArrow(score_partition, "doc_id BIGINT, score DOUBLE")


def _sample_chunks(text: bytes, max_chunks: int) -> bytes:
    chunks = split_into_chunks(text)
    positions = np.linspace(0, len(chunks) - 1, min(len(chunks), max_chunks))
    return chunks[positions.round().astype(np.int64)].tobytes()
