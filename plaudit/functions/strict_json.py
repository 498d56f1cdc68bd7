"""Strictly typed JSON parsing for untrusted messages and model replies.

By default, ``from_json`` coerces the number 7 to the string "7" and ignores text after the closing
brace. This module parses values as VARIANT to preserve their JSON type, and accepts a document
only if it spans the entire input. Invalid input returns null and never raises an error.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    octet_length,
    schema_of_variant,
    struct,
    substring,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

_JSON_TYPES = {
    "bigint": "BIGINT",
    "int": "BIGINT",
    "string": "STRING",
    "boolean": "BOOLEAN",
}
_STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_SEAL = "_seal"

# Leading characters and literals of non-string JSON values coerced to strings. Numbers that
# overflow a double are quoted.
_OTHER_TYPE_STARTS = '-0123456789[{"'
_OTHER_TYPE_WORDS = ("true", "false")


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate key. Spark otherwise rejects the whole document.

    This is a session-level setting, so call it on the session of the DataFrame being parsed.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_object(text: Column, names: Sequence[str]) -> Column:
    """Parse a single JSON object into a struct of the named VARIANT fields; null for other input."""
    return _parse_fields(text, dict.fromkeys(names, "variant"))


def parse_record(text: Column, types: Mapping[str, str]) -> Column:
    """Parse JSON into a struct of the given fields and SQL types; the first must be bigint or string.

    Returns null unless the text is a single JSON object whose fields are absent, null or correctly
    typed. VARIANT parsing is expensive, so it is only a fallback when the fast path is inconclusive.
    """
    # The parser rejects mistyped numbers and booleans, but coerces any value to a string.
    string_fields = [name for name, sql_type in types.items() if sql_type == "string"]

    def validate_types(record: Column) -> Column:
        values = (
            record[name].cast(sql_type).alias(name) for name, sql_type in types.items()
        )
        mismatches = (
            ~schema_of_variant(record[name]).isin("STRING", "VOID")
            for name in string_fields
        )
        is_invalid = reduce(operator.or_, mismatches, record.isNull())
        return when(is_invalid, None).otherwise(struct(*values))

    fallback = _evaluate_once(
        _parse_fields(text, {**types, **dict.fromkeys(string_fields, "variant")}),
        validate_types,
    )

    def accept_or_fall_back(record: Column) -> Column:
        is_complete = record["corrupt"].isNull() & (record[_SEAL] == xxhash64(text))
        is_unambiguous = reduce(
            operator.and_,
            (_is_unambiguous_string(record[name]) for name in string_fields),
            is_complete,
        )
        values = struct(*(record[name].alias(name) for name in types))
        return when(is_unambiguous, values).otherwise(fallback)

    return _evaluate_once(_parse_with_sentinel_field(text, types), accept_or_fall_back)


def parse_array(text: Column) -> Column:
    """Parse a single JSON array into an array of VARIANT; null for other input."""
    return _parse_between_sentinels(
        text, "array<variant>", ("[", "]"), lambda array: get(array, 0)
    )


def strict_cast(value: Column, sql_type: str) -> Column:
    """Cast a VARIANT to an SQL type, returning null on a JSON type mismatch or overflow."""
    return when(
        schema_of_variant(value) == _JSON_TYPES[sql_type], value.try_cast(sql_type)
    )


def is_given(value: Column) -> Column:
    """Return whether a VARIANT is neither SQL null nor JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def field(value: Column, name: str, sql_type: str) -> Column:
    """Extract a VARIANT field with ``strict_cast``; null if the VARIANT is not an object."""
    return strict_cast(try_variant_get(value, f"$.{name}", "variant"), sql_type)


def extract_reply_text(envelope: Column) -> Column:
    """Extract the text of the first content block in a model's reply envelope."""
    text = try_variant_get(
        parse_object(envelope, ["content"])["content"], "$[0].text", "variant"
    )
    return _evaluate_once(text, lambda value: strict_cast(value, "string"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once, however often ``func`` references it."""
    return transform(F.array(value), func)[0]


def _parse_with_sentinel_field(text: Column, types: Mapping[str, str]) -> Column:
    """Parse an object with the input's hash inserted as a sentinel field before the final brace.

    The parser reaches the sentinel only if the object does not end earlier.
    """
    unclosed_json = substring(text.cast("binary"), 1, octet_length(text) - 1).cast(
        "string"
    )
    json_with_sentinel = concat(
        unclosed_json, lit(f',"{_SEAL}":'), xxhash64(text), lit("}")
    )
    fields = {**types, _SEAL: "bigint", "corrupt": "string"}
    schema = ", ".join(f"`{name}` {sql_type}" for name, sql_type in fields.items())
    return from_json(
        when(text.endswith("}"), json_with_sentinel), schema, _STANDARD_JSON
    )


def _is_unambiguous_string(value: Column) -> Column:
    """Return whether a parsed string is null or cannot have been coerced from another JSON type."""
    has_ambiguous_prefix = F.ascii(value).isin(*map(ord, _OTHER_TYPE_STARTS))
    return value.isNull() | ~(has_ambiguous_prefix | value.isin(*_OTHER_TYPE_WORDS))


def _parse_fields(text: Column, types: Mapping[str, str]) -> Column:
    fields = ", ".join(f"`{name}`: {sql_type}" for name, sql_type in types.items())
    first_field = next(iter(types))
    return _parse_between_sentinels(
        text,
        f"struct<{fields}>",
        (f'{{"{first_field}":', "}"),
        lambda record: record[first_field],
    )


def _parse_between_sentinels(
    text: Column,
    sql_type: str,
    sentinel_delimiters: tuple[str, str],
    extract_hash: Callable[[Column], Column],
) -> Column:
    """Parse the text between two sentinels: values of the same type that contain the input's hash.

    The parser normally ignores trailing content, but here it is detected as it displaces a sentinel.
    """
    digest, (opening, closing) = xxhash64(text), sentinel_delimiters
    prefix = concat(lit(f'{{"row":[{opening}'), digest, lit(f"{closing},"))
    suffix = concat(lit(f",{opening}"), digest, lit(f"{closing}]}}"))
    schema = f"row array<{sql_type}>, corrupt string"

    def extract_valid_payload(result: Column) -> Column:
        first, payload, last = (get(result["row"], i) for i in range(3))
        hash_checks = [
            extract_hash(sentinel).try_cast("bigint") == digest
            for sentinel in (first, last)
        ]
        return when(
            reduce(operator.and_, hash_checks, result["corrupt"].isNull()), payload
        )

    parsed = from_json(concat(prefix, text, suffix), schema, _STANDARD_JSON)
    return _evaluate_once(parsed, extract_valid_payload)
