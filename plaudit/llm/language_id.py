"""Two-stage language identification: predict the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed byte n-grams. The SVM
for two related languages is trained on only those two, so its weights focus on the features that
distinguish them. Each SVM is fitted in its own task; prediction needs no shuffle.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from plaudit.llm.batches import to_bytes_list, slice_batches
from plaudit.llm.corpus import sampling_key, select_texts, valid_text
from plaudit.llm.linear_svm import OneVsOneClassifier, fit_svm
from plaudit.plans.shared_storage import materialised

UNDETERMINED = "und"
OTHER_FAMILY = "other"

# ISO 639-1 codes by language family.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "dravidian": "kn ml ta te",
    "germanic": "af da de en fy is lb nl no sv",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "malayo-polynesian": "id jv mg ms su tl",
    "romance": "ca es fr gl it oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tr tt uz",
    "uralic": "et fi hu",
}

_LETTER = r"\p{L}"
_EXCERPT_WORDS = (1, 3, 10)
_SLICE_BYTES = 256 << 10
_HASHED_BYTES = 64 << 10

# Bit masks that extract n-grams of one to four bytes, and odd multipliers that hash them.
_GRAM_MASKS = np.array([[0xFF], [0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_GRAM_FACTORS = np.array(
    [[0x9E3779B1], [0x85EBCA77], [0xC2B2AE3D], [0x27D4EB2F]], np.uint32
)


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training settings. At most ``documents_per_language`` documents are sampled per language.

    ``families`` maps each family to space-separated language codes; unlisted languages fall under
    ``OTHER_FAMILY``. ``max_languages`` bounds the model size: input with more is rejected.
    """

    documents_per_language: int = 2_000
    families: Mapping[str, str] = field(default_factory=FAMILIES.copy)
    max_languages: int = 128
    feature_bits: int = 14
    cost: float = 1.0
    seed: int = 2


class LanguageModel(NamedTuple):
    feature_bits: int
    families: OneVsOneClassifier
    languages: dict[str, OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language and the product of its family and language confidences."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = np.flatnonzero(pc.match_substring_regex(texts, _LETTER))
        if self.languages and len(valid_indices):
            lowercased = to_bytes_list(pc.utf8_lower(texts.take(valid_indices)))
            profiles = np.array(
                [_build_ngram_profile(text, self.feature_bits) for text in lowercased]
            )
            predicted_families, scores[valid_indices] = self.families.winners(profiles)
            for family in set(predicted_families):
                in_family = predicted_families == family
                predictions[valid_indices[in_family]], confidence = self.languages[
                    family
                ].winners(profiles[in_family])
                scores[valid_indices[in_family]] *= confidence
        return predictions, scores


def train_language_model(
    docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train on ``text`` and ``lang``, ignoring rows with a null language or no letters."""
    sample = _sample_per_language(docs, config)
    family_by_language = {
        code: family
        for family, codes in config.families.items()
        for code in codes.split()
    }
    languages_by_family: dict[str, list[str]] = {}
    for (language,) in sorted(sample.select("lang").distinct().collect()):
        languages_by_family.setdefault(
            family_by_language.get(language, OTHER_FAMILY), []
        ).append(language)

    class_pairs = list(combinations(languages_by_family.values(), 2))
    for languages in languages_by_family.values():
        class_pairs += [
            ([first], [second]) for first, second in combinations(languages, 2)
        ]
    svm_weights = iter(_fit_pairwise_svms(sample, class_pairs, config))

    def build_classifier(classes: list[str]) -> OneVsOneClassifier:
        weights = np.array(
            [next(svm_weights) for _ in combinations(classes, 2)], np.float32
        )
        return OneVsOneClassifier(
            classes, weights.reshape(-1, 1 << config.feature_bits)
        )

    family_classifier = build_classifier(list(languages_by_family))
    language_classifiers = {
        family: build_classifier(languages)
        for family, languages in languages_by_family.items()
    }
    return LanguageModel(config.feature_bits, family_classifier, language_classifiers)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` for the whole text, and a ``score`` from 0 to 1 per row.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Duplicate rows and rows with a null id are classified like any other.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            predictions, scores = model.predict(batch["text"])
            columns = {"lang_pred": pa.array(predictions, pa.string()), "score": scores}
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    return select_texts(docs).mapInArrow(
        predict, "doc_id BIGINT, lang_pred STRING, score DOUBLE"
    )


def _build_ngram_profile(text: bytes, bits: int) -> np.ndarray:
    """Return the square roots of the hashed n-grams' relative frequencies, a unit vector."""
    ngrams = np.ndarray(len(text) + 1, "<u4", b" %b   " % text, strides=(1,))
    counts = np.zeros(1 << bits, np.float32)
    for start in range(0, len(ngrams), _HASHED_BYTES):
        hashes = (
            ngrams[start : start + _HASHED_BYTES].copy() & _GRAM_MASKS
        ) * _GRAM_FACTORS
        counts += np.bincount(hashes.ravel() >> 32 - bits, minlength=1 << bits).astype(
            np.float32
        )
    return np.sqrt(counts / (len(ngrams) * len(_GRAM_MASKS)))


def _sample_per_language(docs: DataFrame, config: LanguageTrainingConfig) -> DataFrame:
    """Sample up to a quota per language, downsampling to about twice that before shuffling text."""
    labelled = docs.select("doc_id", valid_text(), col("lang").cast("string")).dropna(
        subset="lang"
    )
    language_counts = (
        labelled.groupBy("lang").count().limit(config.max_languages + 1).toArrow()
    )
    if language_counts.num_rows > config.max_languages:
        raise ValueError(
            f"there are more than max_languages={config.max_languages} languages"
        )

    quota = config.documents_per_language
    sample_key = sampling_key(config.seed)
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(sample_key, "text")
    )
    return materialised(
        labelled.join(
            broadcast(docs.sparkSession.createDataFrame(language_counts)), "lang"
        )
        .filter((sample_key * col("count") < 2 * quota) & col("text").rlike(_LETTER))
        .select("lang", "text", row_number.alias("place"))
        .filter(col("place") <= quota)
    )


def _fit_pairwise_svms(
    sample: DataFrame,
    class_pairs: Sequence[tuple[list[str], list[str]]],
    config: LanguageTrainingConfig,
) -> list[np.ndarray]:
    """Fit SVM weights for each class pair, with the first class positive and the second negative.

    The languages in a class share one quota, so no task gets more than two quotas of documents.
    """
    assignment_rows = [
        (
            pair_id,
            language,
            sign,
            max(1, config.documents_per_language // len(languages)),
        )
        for pair_id, pair in enumerate(class_pairs)
        for sign, languages in zip((1, -1), pair)
        for language in languages
    ]
    spark = sample.sparkSession
    assignments = spark.createDataFrame(
        assignment_rows, "duel INT, lang STRING, sign INT, quota INT"
    )

    def fit_pair(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [(name, "ascending") for name in ("lang", "place", "excerpt")]
        )
        rows = list(zip(group["columns"].to_numpy(), group["values"].to_numpy()))
        weights = fit_svm(
            rows, group["sign"].to_pylist(), 1 << config.feature_bits, config.cost
        )
        return pa.table({"duel": group["duel"][:1], "weights": [weights]})

    examples = sample.mapInArrow(
        partial(_build_training_examples, config.feature_bits),
        "lang STRING, place INT, excerpt BIGINT, columns ARRAY<INT>, values ARRAY<FLOAT>",
    )
    pair_examples = examples.join(broadcast(assignments), "lang").filter(
        col("place") <= col("quota")
    )
    svm_weights = pair_examples.groupBy("duel").applyInArrow(
        fit_pair, "duel INT, weights ARRAY<FLOAT>"
    )
    return list(svm_weights.toArrow().sort_by("duel")["weights"].to_numpy())


def _build_training_examples(
    bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield sparse n-gram profiles of each text, plus excerpts so the model handles short texts."""
    for batch in slice_batches(batches, _SLICE_BYTES):
        variants = zip(
            *map(_with_excerpts, to_bytes_list(pc.utf8_lower(batch["text"])))
        )
        for excerpt_index, texts in enumerate(variants):
            profiles = [_build_ngram_profile(text, bits) for text in texts]
            yield pa.record_batch(
                {
                    "lang": batch["lang"],
                    "place": batch["place"],
                    "excerpt": [excerpt_index] * len(texts),
                    "columns": [
                        np.flatnonzero(profile > 0).astype(np.int32)
                        for profile in profiles
                    ],
                    "values": [profile[profile > 0] for profile in profiles],
                }
            )


def _with_excerpts(text: bytes) -> Iterator[bytes]:
    yield text
    words, rng = text.split(), random.Random(text)
    for num_words in _EXCERPT_WORDS:
        start = rng.randint(0, max(0, len(words) - num_words))
        yield b" ".join(words[start : start + num_words])
