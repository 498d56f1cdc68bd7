"""Quality filtering by text statistics: two fixed rules, then an isolation forest over the rest."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_uppercase, punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, ceil, col, greatest, lit, try_divide

from plaudit.llm.batches import (
    TokenizedTexts,
    to_bytes_list,
    byte_counts,
    changes,
    slice_batches,
)
from plaudit.llm.corpus import get_binary_labels, sample_rows, select_texts
from plaudit.llm.isolation_forest import IsolationForest
from plaudit.plans.shared_storage import materialised

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_punctuation",
    "n_plain_words",
    "n_echo_words",
)

_SLICE_BYTES = 512 << 10
_SCORE_STEPS = 1_000


@dataclass(frozen=True)
class QualityRules:
    """Settings for the fixed rules, the isolation forest and its threshold calibration.

    Each tree is fitted on ``tree_documents`` documents sampled from those that pass the fixed
    rules. During calibration, dropping a good document costs as much as keeping ``good_weight``
    bad ones.
    """

    min_words: int = 20
    max_repeat_pct: int = 30
    trees: int = 200
    tree_documents: int = 256
    good_weight: float = 2.0
    uncalibrated_threshold: float = 1.0
    seed: int = 9


def apply_quality_rules(
    docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the ``compute_text_statistics`` columns plus ``base_failed``, ``anomaly`` and ``kept``.

    A document is rejected if it fails a fixed rule or its anomaly score exceeds the threshold. The
    threshold is calibrated against ``labels.quality`` (1 good, 0 bad) on all labelled documents
    that pass the fixed rules. If there are none, ``uncalibrated_threshold`` is used, which by
    default rejects nothing.

    Null and empty texts have no words, so they fail. Duplicate rows and rows with a null id are
    evaluated like any other row. Null and conflicting labels are ignored.
    """
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_pct * col("n_words")
    base_failed = (col("n_words") < rules.min_words) | too_repetitive
    text_stats = materialised(
        compute_text_statistics(docs).withColumn("base_failed", base_failed)
    )
    forest = _fit_forest(text_stats.where(~col("base_failed")), rules)

    @arrow_udf("double")
    def score_anomaly(*features: pa.Array) -> pa.Array:
        return pa.array(forest.anomaly(np.column_stack(features)))

    scored = materialised(
        text_stats.withColumn("anomaly", score_anomaly(*_build_feature_columns()))
    )
    threshold = _calibrate_threshold(scored.where(~col("base_failed")), labels, rules)
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("anomaly") <= threshold)
    )


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and counts over each full text, splitting words on ASCII whitespace.

    - ``n_words``: total words.
    - ``word_chars``: code points in those words.
    - ``n_plain_words``: words that contain only letters.
    - ``n_echo_words``: words equal to both of the two preceding words.
    - ``n_repeat_words``: words within an eight-word window that occurs more than once.
    - ``n_symbols``, ``n_capitals``, ``n_punctuation``: ASCII characters of each class.
    - ``n_lines``: non-blank lines.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    """

    def compute_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            counts = _compute_text_counts(batch["text"])
            columns = {name: np.asarray(counts[name], np.int64) for name in STATISTICS}
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    schema = ", ".join(f"{name} BIGINT" for name in ("doc_id", *STATISTICS))
    return select_texts(docs).mapInArrow(compute_partition_stats, schema)


def _compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray | list[int]]:
    words = TokenizedTexts.of(texts)
    byte_histogram = byte_counts(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.entry]
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in to_bytes_list(texts)
    ]
    return {
        "n_words": words.per_text(),
        "word_chars": np.bincount(words.text, word_lengths, len(texts)),
        "n_symbols": byte_histogram[:, list(SYMBOLS)].sum(axis=1),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": words.per_text(_flag_repeated_windows(words)),
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_capitals": byte_histogram[:, list(ascii_uppercase.encode())].sum(axis=1),
        "n_punctuation": byte_histogram[:, list(punctuation.encode())].sum(axis=1),
        "n_plain_words": words.per_text(
            words.having(pc.utf8_is_alpha(words.vocabulary))
        ),
        "n_echo_words": words.per_text(_flag_consecutive_repeats(words)),
    }


def _flag_consecutive_repeats(words: TokenizedTexts) -> np.ndarray:
    equals_previous = ~(changes(words.entry) | changes(words.text))
    return equals_previous & np.roll(equals_previous, 1)


def _flag_repeated_windows(words: TokenizedTexts) -> np.ndarray:
    """Flag words in windows that repeat within a text, using prefix doubling for exact window ids."""
    n_words = len(words.entry)
    window_ids, _ = pd.factorize(words.text * len(words.vocabulary) + words.entry)
    width = 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        window_ids, _ = pd.factorize(window_ids[:-step] * n_words + window_ids[step:])
        width += step
    starts = np.flatnonzero(np.bincount(window_ids)[window_ids] > 1)
    covered = np.zeros(n_words, bool)
    for offset in range(REPEAT_WINDOW):
        covered[starts + offset] = True
    return covered


def _build_feature_columns() -> list[Column]:
    """Build length-normalised ratio features, smoothed to reduce their variance on short texts.

    Some features tolerate a few occurrences, such as a heading repeated at the end. These are rare
    enough for the forest to isolate, but do not indicate low quality.
    """

    def smoothed_ratio(
        numerator: Column, denominator: str, smoothing: int, tolerance: int = 0
    ) -> Column:
        return try_divide(
            greatest(numerator - tolerance, lit(0)), col(denominator) + smoothing
        )

    return [
        smoothed_ratio(col("word_chars"), "n_words", smoothing=1),
        smoothed_ratio(col("n_symbols"), "n_words", smoothing=20, tolerance=3),
        smoothed_ratio(col("n_dup_lines"), "n_lines", smoothing=10, tolerance=3),
        smoothed_ratio(col("n_echo_words"), "n_words", smoothing=20, tolerance=3),
        smoothed_ratio(col("n_capitals"), "word_chars", smoothing=100),
        smoothed_ratio(col("n_punctuation"), "word_chars", smoothing=100),
        smoothed_ratio(col("n_words") - col("n_plain_words"), "n_words", smoothing=20),
    ]


def _fit_forest(passing_docs: DataFrame, rules: QualityRules) -> IsolationForest:
    sample = sample_rows(passing_docs, rules.trees * rules.tree_documents, rules.seed)
    features = np.column_stack(
        sample.select(_build_feature_columns()).toArrow().columns
    )
    return IsolationForest.fit(features, rules.trees, rules.tree_documents, rules.seed)


def _calibrate_threshold(
    passing_docs: DataFrame, labels: DataFrame, rules: QualityRules
) -> float:
    """Return the median of the lowest-cost thresholds, using a histogram of all labelled rows."""
    score_bin = ceil(col("anomaly") * _SCORE_STEPS).alias("step")
    labelled = passing_docs.join(get_binary_labels(labels, "quality"), "doc_id")
    counts = np.zeros((2, _SCORE_STEPS + 1))
    for label, bin_index, n_docs in (
        labelled.groupBy("label", score_bin).count().collect()
    ):
        counts[label, bin_index] = n_docs
    if not counts.any():
        return rules.uncalibrated_threshold
    bad_kept, good_kept = counts.cumsum(axis=1)
    cost = bad_kept + rules.good_weight * (good_kept[-1] - good_kept)
    best_bins = np.flatnonzero(cost == cost.min())
    return float(best_bins[len(best_bins) // 2] / _SCORE_STEPS)
