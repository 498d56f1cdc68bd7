"""Corpus pipeline: filter, deduplicate and pack raw documents into training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All stages except the last preserve their input columns, including any extra ones.

Every stage drops rows with a null ``doc_id`` and deduplicates on ``doc_id``. Null text is treated
as empty, nulls in other columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from plaudit.llm.corpus import load, deduplicate_by_id, filter_kept_docs
from plaudit.llm.exact_dedup import find_exact_duplicates
from plaudit.llm.near_dedup import find_near_duplicates
from plaudit.llm.packing import pack_documents
from plaudit.llm.quality_rules import apply_quality_rules
from plaudit.llm.queries import PACKING, PACKING_TOKENIZER
from plaudit.llm.segment_cache import get_tokenizer_path
from plaudit.llm.suffix.dedup import remove_duplicate_spans
from plaudit.plans.shared_storage import materialised, shuffles_released


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including empty), too repetitive or anomalous."""
    docs = deduplicate_by_id(docs)
    return filter_kept_docs(
        docs, apply_quality_rules(docs, load(spark, sf_dir, "labels"))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping the highest ``doc_id``."""
    docs = deduplicate_by_id(docs)
    return filter_kept_docs(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ``doc_id`` per near-duplicate cluster (80% five-word shingle similarity).

    Documents with no words never match and are always kept.
    """
    docs = deduplicate_by_id(docs)
    return filter_kept_docs(docs, find_near_duplicates(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen 100-byte spans, drop empty texts and recompute ``n_chars``."""
    deduped_docs = remove_duplicate_spans(deduplicate_by_id(docs)).filter(
        col("text") != ""
    )
    if "n_chars" in deduped_docs.columns:
        deduped_docs = deduped_docs.withColumn("n_chars", length("text").cast("long"))
    return deduped_docs


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token ids and positions in the packed sequences.

    Empty text is encoded as just the end-of-document token.
    """
    chunks = pack_documents(
        deduplicate_by_id(docs), get_tokenizer_path(PACKING_TOKENIZER), PACKING
    )
    return chunks.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("suffix_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output to shared storage."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        with shuffles_released(spark):
            docs = materialised(result)
    return docs
