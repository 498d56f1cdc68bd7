"""Learning which words and word stems mark a text as toxic, in whatever language it is written."""

from __future__ import annotations

import math
from collections.abc import Iterator
from string import punctuation
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit

from plaudit.llm.batches import TokenizedTexts, slice_batches

WHOLE_WORD = 0
STEM_LENGTHS = (3, 4, 5, 6)
LIKELY, SURE = 1, 2

# What each grade takes: evidence, as a log likelihood ratio, and a share of toxic texts.
_GRADE_LIMITS = {LIKELY: (5.0, 0.5), SURE: (10.0, 0.8)}
_MARKER_TOXIC_SHARE = 0.9

# Characters that are written for letters to get past filters, and the letters that they stand for.
_LOOK_ALIKES = str.maketrans("013457@$!", "oieastasi", "._*")
_OBFUSCATION_PATTERN = r"\pL[0-9@$!._*]+\pL|^[0-9@$]\pL{3}"
_TRAILING_PUNCTUATION = punctuation + "»”’…"
_LEADING_PUNCTUATION = "".join(sorted(set(punctuation) - set("@$"))) + "«„“‘¡¿"


class NormalisedVocabulary(NamedTuple):
    """A vocabulary in lower case, without outer punctuation and with look-alikes undone."""

    plain: pa.Array
    obfuscated: pa.BooleanArray

    @classmethod
    def of(cls, vocabulary: pa.Array) -> NormalisedVocabulary:
        bare = pc.utf8_ltrim(
            pc.utf8_rtrim(pc.utf8_lower(vocabulary), _TRAILING_PUNCTUATION),
            _LEADING_PUNCTUATION,
        )
        obfuscated = pc.match_substring_regex(bare, _OBFUSCATION_PATTERN)
        undone = [
            word.translate(_LOOK_ALIKES) for word in bare.filter(obfuscated).to_pylist()
        ]
        return cls(
            pc.replace_with_mask(bare, obfuscated, pa.array(undone, bare.type)),
            obfuscated,
        )

    def terms(self, length: int) -> pa.Array:
        """The words themselves, or their stems of so many characters."""
        if length == WHOLE_WORD:
            return self.plain
        return pc.utf8_slice_codeunits(self.plain, 0, length)


class Lexicon(NamedTuple):
    """By stem length, each ``term`` with the ``toxic`` and ``clean`` texts that it was seen in."""

    entries: dict[int, pa.Table]
    toxic_share: float

    @classmethod
    def learn(cls, examples: DataFrame, max_terms: int) -> Lexicon:
        """Count the terms of all labelled texts, and keep the ``max_terms`` with most evidence."""
        texts, toxic_texts = examples.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        toxic_share = (toxic_texts + 1) / (texts + 2)
        evidence = _log_likelihood_ratio(
            col("toxic"), greatest(col("clean") - 1, lit(0)), toxic_share
        )
        found = (
            examples.mapInArrow(
                _count_terms, "length INT, term STRING, toxic BIGINT, clean BIGINT"
            )
            .groupBy("length", "term")
            .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .where(evidence >= _GRADE_LIMITS[LIKELY][0])
            .orderBy(evidence.desc(), "length", "term")
            .limit(max_terms)
            .toArrow()
        )
        lengths = (WHOLE_WORD, *STEM_LENGTHS)
        return cls(
            {it: found.filter(pc.field("length") == it) for it in lengths}, toxic_share
        )

    def grades(
        self, spellings: NormalisedVocabulary, length: int, own_label: int | None
    ) -> np.ndarray:
        """How surely each word, or its stem, is a marker: 0, ``LIKELY`` or ``SURE``.

        For a text that the lexicon was learned from, ``own_label`` takes its vote out again, so
        that it gets the grades that it would get as a new text.
        """
        entries = self.entries[length]
        toxic = entries["toxic"].to_numpy() - (own_label == 1)
        clean = entries["clean"].to_numpy() - (own_label == 0)
        evidence = _log_likelihood_ratio(toxic, clean, self.toxic_share)
        grades = np.zeros(len(entries) + 1, np.int8)
        for least_evidence, least_share in _GRADE_LIMITS.values():
            grades[:-1] += (evidence >= least_evidence) & (
                toxic >= least_share * (toxic + clean)
            )
        return grades[
            pc.index_in(spellings.terms(length), entries["term"]).fill_null(-1)
        ]


def _log_likelihood_ratio(toxic, clean, toxic_share: float):
    """How much better a marker explains the counts than chance does; takes arrays or columns."""
    marker = toxic_share + _MARKER_TOXIC_SHARE * (1 - toxic_share)
    return toxic * math.log(marker / toxic_share) + clean * math.log(
        1 - _MARKER_TOXIC_SHARE
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = TokenizedTexts.of(batch["text"])
        labels = batch["label"].to_numpy()
        spellings = NormalisedVocabulary.of(words.vocabulary)
        for length in (WHOLE_WORD, *STEM_LENGTHS):
            coded = spellings.terms(length).dictionary_encode()
            terms = coded.indices.to_numpy().astype(np.int64)
            size = len(coded.dictionary)
            sightings = pd.unique(terms[words.entry] * len(labels) + words.text)
            term, text = np.divmod(sightings, len(labels))
            yield pa.record_batch(
                {
                    "length": np.full(size, length, np.int32),
                    "term": coded.dictionary,
                    "toxic": np.bincount(term[labels[text] == 1], minlength=size),
                    "clean": np.bincount(term[labels[text] == 0], minlength=size),
                }
            )
