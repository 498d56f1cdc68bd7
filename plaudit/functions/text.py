"""Tokenisation, phrase extraction and prompt templates."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    concat,
    lit,
    lower,
    regexp_replace,
    split,
    trim,
)

_SEPARATORS = r"[^\p{L}\p{Nd}]+"


def normalise_text(text: Column | str) -> Column:
    """Return the text's alphanumeric tokens, lowercased and joined by single spaces.

    Lowercasing runs last because it can add a combining mark, which must not split a word.
    """
    return lower(trim(regexp_replace(text, _SEPARATORS, " ")))


def words(text: Column | str) -> Column:
    """Tokenise the output of ``normalise_text`` into an array, which is empty if there are no words."""
    return split_words(normalise_text(text))


def split_words(normalised_text: Column | str) -> Column:
    return array_remove(split(normalised_text, " "), "")


def phrase_at(tokens: Column | str, index: Column, length: Column | int) -> Column:
    """Join up to ``length`` tokens with single spaces, starting at the zero-based ``index``."""
    return array_join(F.slice(tokens, index + 1, length), " ")


def fill_template(template: str, **values: Column) -> Column:
    """Replace each ``{NAME}`` in one pass, so that placeholders inside values are not expanded."""
    parts = _compile_placeholder_pattern(values).split(template)
    return concat(
        *(values[part] if i % 2 else lit(part) for i, part in enumerate(parts))
    )


def fill_text(template: str, **values: str) -> str:
    """Like ``fill_template`` on Python strings, for prompts that depend on a reply in the same task."""
    return _compile_placeholder_pattern(values).sub(
        lambda match: values[match[1]], template
    )


def _compile_placeholder_pattern(names: Iterable[str]) -> re.Pattern:
    return re.compile(r"\{(" + "|".join(map(re.escape, names)) + r")\}")
