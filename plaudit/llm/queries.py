"""Corpus queries over a folder of tables, each callable as ``query(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, crc32, lit, lower, sha2, size

from plaudit.llm import sentence_pieces
from plaudit.llm.corpus import load
from plaudit.llm.exact_dedup import find_exact_duplicates
from plaudit.llm.language_id import identify_languages, train_language_model
from plaudit.llm.near_dedup import find_near_duplicates
from plaudit.llm.packing import PackingConfig, pack_documents
from plaudit.llm.quality_classifier import score_quality, train_quality_network
from plaudit.llm.quality_rules import apply_quality_rules
from plaudit.llm.segment_cache import get_tokenizer_path
from plaudit.llm.sketches import SimilarityConfig
from plaudit.llm.suffix.dedup import compute_span_removals
from plaudit.llm.toxicity import score_toxicity, train_toxicity_model

PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING = PackingConfig(end_id=1)
PIECE_MODEL = "piece_bpe_32k.model"


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents: at least 85% Jaccard similarity on three-word shingles."""
    config = SimilarityConfig(shingle_words=3, threshold_pct=85)
    return find_near_duplicates(load(spark, folder, "documents"), config)


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, with a quarter of the documents held out of training."""
    docs = load(spark, folder, "documents")
    held_out = _in_fold(2, folds=4)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being toxic, with a third of the labels held out."""
    docs = load(spark, folder, "documents")
    held_out = _in_fold(1, folds=3)
    model = train_toxicity_model(docs, load(spark, folder, "labels").filter(~held_out))
    return _threshold_scores(score_toxicity(docs, model), held_out, threshold=0.7)


def packing(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack documents into training sequences of up to 2,048 tokens and return the piece layout."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER, tokenizers)
    return pack_documents(
        load(spark, folder, "documents"), tokenizer_path, PACKING
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "window",
        "step_id",
        "rank",
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the highest ``doc_id`` as kept."""
    groups = find_exact_duplicates(load(spark, folder, "documents"))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document after removing every 100-byte substring that occurred earlier."""
    n_removed = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return compute_span_removals(
        load(spark, folder, "documents"), min_length=100
    ).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being good, with a fifth of the labels held out."""
    docs = load(spark, folder, "documents")
    held_out = _in_fold(0, folds=5)
    network = train_quality_network(
        docs, load(spark, folder, "labels").filter(~held_out)
    )
    return _threshold_scores(score_quality(docs, network), held_out, threshold=0.3)


def piece_encoding(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, token count and round-trip check result."""
    model_path = get_tokenizer_path(PIECE_MODEL, tokenizers)
    encoded = sentence_pieces.encode(load(spark, folder, "documents"), model_path)
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and its fixed-rule and isolation forest results."""
    results = apply_quality_rules(
        load(spark, folder, "documents"), load(spark, folder, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select("doc_id", *count_columns, "base_failed", "kept", "anomaly")


def _in_fold(fold: int, folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % folds == fold


def _threshold_scores(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)
