"""Toxicity scoring with gradient-boosted trees over a few dense, document-level features.

The features are the match densities of a predefined and a learned lexicon, the proximity of matches
to second-person pronouns, and the rates of capitals, punctuation and obfuscated spellings. Isotonic
calibration converts the trees' margins to probabilities. Scoring is a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_uppercase, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from plaudit.llm.batches import TokenizedTexts, byte_counts, slice_batches
from plaudit.llm.boosting import BoostingConfig, CalibratedTrees
from plaudit.llm.corpus import sample_labelled_docs, select_texts
from plaudit.llm.lexicon import (
    LIKELY,
    STEM_LENGTHS,
    SURE,
    WHOLE_WORD,
    Lexicon,
    NormalisedVocabulary,
)
from plaudit.plans.shapes import spread

# Common English insults. Their weight is learned from the labels.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dumb",
    "fool",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "scum",
    "stupid",
)

# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = (
    "you",
    "your",
    "yours",
    "yourself",
    "you're",
    "du",
    "dich",
    "dir",
    "dein",
    "deine",
    "euch",
    "tu",
    "toi",
    "vous",
    "votre",
    "tú",
    "usted",
    "ustedes",
    "vosotros",
)

MAX_PROXIMITY_WORDS = 5

# Lower-confidence ("likely") terms get no raw count feature: any long text has a few by chance.
_TRUSTED_LEXICONS = ("listed", "sure_word", "sure_stem", "any")
FEATURES = (
    *(
        f"{name}_{metric}"
        for name in _TRUSTED_LEXICONS
        for metric in ("hits", "density")
    ),
    "likely_density",
    "second_person_rate",
    "second_person_proximity",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
)


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Settings for training the lexicon and trees on up to ``max_documents`` labelled samples."""

    max_documents: int = 20_000
    max_terms: int = 50_000
    listed_words: tuple[str, ...] = INSULTS
    second_person: tuple[str, ...] = SECOND_PERSON
    boosting: BoostingConfig = BoostingConfig()
    seed: int = 3


class ToxicityFeatureExtractor(NamedTuple):
    """Extracts ``FEATURES`` from text using word lists and a learned lexicon."""

    listed_words: tuple[str, ...]
    second_person: tuple[str, ...]
    lexicon: Lexicon

    def measure(self, texts: pa.Array, own_label: int | None = None) -> np.ndarray:
        tokens = TokenizedTexts.of(texts)
        byte_histogram = byte_counts(texts)
        vocabulary = NormalisedVocabulary.of(tokens.vocabulary)
        word_count = tokens.per_text() + 1
        byte_count = byte_histogram.sum(axis=1) + 1

        def match_terms(terms: tuple[str, ...]) -> np.ndarray:
            return tokens.having(
                pc.is_in(vocabulary.plain, pa.array(terms, pa.string()))
            )

        def compute_char_rate(characters: str) -> np.ndarray:
            return byte_histogram[:, list(characters.encode())].sum(axis=1) / byte_count

        word_grades = self.lexicon.grades(vocabulary, WHOLE_WORD, own_label)
        stem_grades = np.max(
            [
                self.lexicon.grades(vocabulary, length, own_label)
                for length in STEM_LENGTHS
            ],
            0,
        )
        matches = {
            "listed": match_terms(self.listed_words),
            "sure_word": (word_grades == SURE)[tokens.entry],
            "sure_stem": (stem_grades == SURE)[tokens.entry],
            "likely": (np.maximum(word_grades, stem_grades) >= LIKELY)[tokens.entry],
        }
        matches["any"] = matches["listed"] | matches["sure_word"] | matches["sure_stem"]
        is_pronoun = match_terms(self.second_person)

        features = {
            "second_person_rate": tokens.per_text(is_pronoun) / word_count,
            "second_person_proximity": _proximity_scores(
                tokens, matches["any"], is_pronoun
            ),
            "capital_rate": compute_char_rate(ascii_uppercase),
            "punctuation_rate": compute_char_rate(punctuation),
            "exclamation_rate": compute_char_rate("!?"),
            "obfuscation_rate": tokens.per_text(tokens.having(vocabulary.obfuscated))
            / word_count,
        }
        for name, is_match in matches.items():
            features[f"{name}_hits"] = tokens.per_text(is_match)
            features[f"{name}_density"] = features[f"{name}_hits"] / word_count
        return np.column_stack([features[name] for name in FEATURES])


class ToxicityModel(NamedTuple):
    signals: ToxicityFeatureExtractor
    classifier: CalibratedTrees


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train a model on the documents whose ``labels.toxic`` is 1 or 0.

    Null and conflicting labels are ignored, and texts are deduplicated. If no toxic documents
    remain, the model scores everything 0.
    """
    examples = spread(
        sample_labelled_docs(docs, labels, "toxic", config.max_documents, config.seed)
    )
    lexicon = Lexicon.learn(examples, config.max_terms)
    extractor = ToxicityFeatureExtractor(
        config.listed_words, config.second_person, lexicon
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for label in batch["label"].unique().to_pylist():
                label_batch = batch.filter(pc.equal(batch["label"], label))
                columns = extractor.measure(
                    label_batch["text"], own_label=label
                ).T.copy()
                yield pa.record_batch(
                    [label_batch["label"], *columns], ["label", *FEATURES]
                )

    schema = ", ".join(["label INT", *(f"{name} DOUBLE" for name in FEATURES)])
    table = examples.mapInArrow(extract_features, schema).toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    features = np.column_stack(table.select(FEATURES).columns)
    targets = table["label"].to_numpy()
    return ToxicityModel(
        extractor, CalibratedTrees.fit(features, targets, config.boosting)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its text as a whole is toxic.

    Null text is scored as empty text, whose features are all 0. Duplicate rows and rows with a null
    id are scored like any other.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            scores = model.classifier.probabilities(
                model.signals.measure(batch["text"])
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return select_texts(docs).mapInArrow(score_batches, "doc_id BIGINT, score DOUBLE")


def _proximity_scores(
    tokens: TokenizedTexts, is_match: np.ndarray, is_pronoun: np.ndarray
) -> np.ndarray:
    """For each text, sum 1 / distance over all nearby (lexicon match, pronoun) pairs."""
    scores = np.zeros(tokens.text_count)
    positions = np.flatnonzero(is_match)
    for distance in range(1, MAX_PROXIMITY_WORDS + 1):
        for neighbours in (positions - distance, positions + distance):
            in_bounds = (neighbours >= 0) & (neighbours < len(is_match))
            text_index = tokens.text[positions[in_bounds]]
            neighbours = neighbours[in_bounds]
            near_pronoun = is_pronoun[neighbours] & (
                tokens.text[neighbours] == text_index
            )
            scores += (
                np.bincount(text_index[near_pronoun], minlength=tokens.text_count)
                / distance
            )
    return scores
