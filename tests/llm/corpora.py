"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "12 34 !?",
    "nul\x00inside and no-break spaces\x1c\x85here",
    "ÉCOLE école Straße İstanbul 東京 🙂🙂 é ́x",
]

# Column names that the operators use for outputs and intermediate values.
CONFLICTING_COLUMNS = (
    "bucket bytes digest features kept label n_words score spans start task".split()
)


def prose(
    seed: int, words: int, syllables: str = "ka lo mi ne su ta ri vo pe da"
) -> str:
    """Generate sentences of pseudo-words from randomly chosen syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        + rng.choice([""] * 9 + ["."])
        for _ in range(words)
    )


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    num_partitions: int = 3,
) -> DataFrame:
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(num_partitions)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: lit("other") for name in CONFLICTING_COLUMNS})


def collect_by_id(rows: DataFrame) -> dict:
    return {row.doc_id: row for row in rows.collect()}


def labels(spark: SparkSession, column: str, label_rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(
        list(label_rows), f"doc_id BIGINT, {column} INT"
    ).coalesce(2)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Return ``EDGE_CASE_TEXTS`` keyed by index, plus a long text, a duplicate and a null id."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (100, prose(1, 60_000)),
        *[(101, prose(2, 40))] * 2,
    ]
    return with_conflicting_columns(documents(spark, [*rows, (None, prose(2, 40))]))


def write_corpus(folder: Path, rows: Iterable[tuple], **label_columns: list) -> str:
    """Write documents and labels to a corpus folder as Parquet. Pass labels by column name."""
    doc_ids, texts = map(list, zip(*rows)) if rows else ([], [])
    columns = {
        "doc_id": pa.array(doc_ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **dict.fromkeys(["lang", "source"], pa.nulls(len(texts), pa.string())),
        "n_chars": pa.array([len(text or "") for text in texts], pa.int64()),
    }
    label_arrays = {
        name: pa.array(label_columns.get(name, []), pa.int32())
        for name in ("quality", "toxic")
    }
    labelled_ids = pa.array(label_columns.get("doc_id", []), pa.int64())
    pq.write_table(pa.table(columns), folder / "documents.parquet")
    pq.write_table(
        pa.table({"doc_id": labelled_ids, **label_arrays}), folder / "labels.parquet"
    )
    return str(folder)
