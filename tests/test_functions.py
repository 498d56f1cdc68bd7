from functools import partial

import pytest
from pyspark.sql.functions import lit, timestamp_micros, transform, unix_seconds

from plaudit.functions import numbers, strict_json, text, times


@pytest.fixture
def evaluate(spark):
    return lambda *columns: list(spark.range(1).select(*columns).first())


def test_round2_uses_binary_value_and_round1_uses_decimal_representation(evaluate):
    stored = (numbers.round2(lit(value)) for value in (1.005, 64.085, -0.125))
    assert evaluate(*stored) == [1.0, 64.08, -0.12]
    reported = (numbers.round1(lit(value)) for value in (39.95, 1.15, -0.25))
    assert evaluate(*reported) == [40.0, 1.2, -0.3]


def test_exact_quotients_round_half_away_from_zero(evaluate):
    pairs = [
        (799, 20),
        (-799, 20),
        (799, -20),
        (1, 0),
        (10**18 * 4 - 1, 16 * 10**17 * 5),
    ]
    rounded = (
        numbers.round1_quotient(lit(dividend), lit(divisor))
        for dividend, divisor in pairs
    )
    assert evaluate(*rounded) == [40.0, -40.0, -40.0, None, 0.5]


def test_band_lower_bound_is_inclusive(evaluate):
    bands = (numbers.band(lit(value), (20, 40)) for value in (19, 20, 40, None))
    assert evaluate(*bands) == [0, 1, 2, None]


def test_pre_epoch_timestamps_round_down(evaluate):
    timestamp = timestamp_micros(lit(-1))
    assert evaluate(
        times.utc_date(timestamp).cast("string"),
        unix_seconds(times.window_start(timestamp, 30)),
        times.millis_between(timestamp_micros(lit(0)), timestamp),
    ) == ["1969-12-31", -30, -1]


def test_tokenizes_text_into_lowercase_alphanumeric_words(evaluate):
    texts = ["Don't_BUY Été-2!", " ?! ", "УЖАСНО🎮ゲーム x²", "İyi"]
    assert evaluate(*(text.words(lit(body)) for body in texts)) == [
        ["don", "t", "buy", "été", "2"],
        [],
        ["ужасно", "ゲーム", "x"],
        ["İyi".lower()],
    ]


def test_placeholders_inside_values_are_not_expanded(evaluate):
    template = "{A} {B} {A} {C} 5%"
    expected = "{B}$1 \\{A} {B}$1 {C} 5%"
    assert evaluate(text.fill_template(template, A=lit("{B}$1"), B=lit("\\{A}"))) == [
        expected
    ]
    assert text.fill_text(template, A="{B}$1", B="\\{A}") == expected


def test_parsers_require_exactly_one_valid_json_value(evaluate):
    def can_parse(parse, documents):
        return evaluate(*(parse(lit(document)).isNotNull() for document in documents))

    # Synthetic malformed JSON documents.
    suffixes = ["x", "{}", ",1", "]", "]}", ',{"a":0}]}', ",[0]]}", '],"pair":[{}']
    suffixes += ['],"row":[{},{}', '],"row":[[],[]', '],"row":[{"a":0},{}']
    invalid_values = ["NaN", "'x'", "01", '"\\x"', '"raw\ttab"', "1,"]
    objects = ["", "null", "[{}]", '"{}"', *('{"a":1}' + suffix for suffix in suffixes)]
    objects += [
        f'{{"{name}":{value}}}' for name in ("a", "unread") for value in invalid_values
    ]
    arrays = ["", "null", "{}", '""', *("[1]" + suffix for suffix in suffixes)]
    arrays += [f"[{value}]" for value in invalid_values]

    parse_object = partial(strict_json.parse_object, names=["a"])
    assert not any(
        can_parse(parse_object, objects) + can_parse(strict_json.parse_array, arrays)
    )
    assert all(
        can_parse(parse_object, [' \n{"a" : 1}\t', "{}", '{"corrupt":1,"row":2}'])
    )
    assert all(can_parse(strict_json.parse_array, [" [] ", "[null,7,[],{}]"]))


def test_json_fields_are_never_coerced(evaluate):
    names = ["n", "s", "f", "big", "nil", "absent"]
    document = lit('{"n":6,"n":7,"s":"7","f":7.0,"big":2147483648,"nil":null}')
    fields = [strict_json.parse_object(document, names)[name] for name in names]
    assert (
        evaluate(*(strict_json.strict_cast(field, "int") for field in fields))
        == [7] + [None] * 5
    )
    assert evaluate(
        *(strict_json.strict_cast(field, "string") for field in fields[:2])
    ) == [None, "7"]
    assert evaluate(*map(strict_json.is_given, fields[-3:])) == [True, False, False]


def test_field_type_mismatch_invalidates_record(evaluate):
    def parse_records(*documents):
        types = {"n": "bigint", "small": "int", "flag": "boolean", "s": "string"}
        return evaluate(
            *(strict_json.parse_record(lit(document), types) for document in documents)
        )

    assert parse_records('{"n":1,"flag":null,"s":"7","other":[]}') == [
        (1, None, None, "7")
    ]
    assert parse_records('{"s":null}') == [(None,) * 4]
    invalid_fields = [
        '"n":1.0',
        '"n":""',
        '"n":1e2',
        '"small":2147483648',
        '"flag":"true"',
        '"s":7',
    ]
    assert parse_records(*(f"{{{field}}}" for field in invalid_fields)) == [None] * len(
        invalid_fields
    )


def test_string_field_accepts_only_quoted_values(evaluate):
    def parse_records(literals):
        documents = lit([f'{{"s":{literal}}}' for literal in literals])
        parse = partial(strict_json.parse_record, types={"s": "string"})
        return evaluate(transform(documents, lambda document: parse(document)))[0]

    non_strings = ["7", "-1", "0.5", "1e999", "-1e999", "true", "false", "[]", "{}"]
    assert parse_records(non_strings) == [None] * len(non_strings)
    assert parse_records(f'"{literal}"' for literal in non_strings) == [
        (literal,) for literal in non_strings
    ]


def test_record_must_span_entire_input(evaluate):
    def parse_records(documents):
        parse = partial(strict_json.parse_record, types={"n": "bigint"})
        return evaluate(transform(lit(documents), lambda document: parse(document)))[0]

    # Synthetic malformed JSON documents.
    malformed = [
        '{"n":1}}',
        '{"n":1}{"n":2}',
        '{"n":1,}',
        '{"n":1]',
        '{"n":1,"x":{"y":2}',
        "}",
    ]
    malformed += ['{"n":1,"_seal":1}{"n":2}', '[{"n":1}', '{"n":1,"x":"}']
    assert parse_records(malformed) == [None] * len(malformed)
    valid = [' {"n":1}\n', '{"_seal":"x","n":1}', '{"corrupt":"é","n":1}', "{}"]
    assert parse_records(valid) == [(1,), (1,), (1,), (None,)]
