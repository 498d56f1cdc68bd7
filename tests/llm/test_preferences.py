"""Tests for preference formatting. All conversations are synthetic."""

import random
from collections import defaultdict
from itertools import takewhile

import pytest
from pyspark.sql.functions import lit

from plaudit.llm.preferences import ChatTemplate, format_preferences

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
TEMPLATE = ChatTemplate(
    before_role="<", after_role=">", end_of_turn="§", between_turns="\n"
)


def formatted(spark, chosen, rejected, **options):
    extra_columns = dict.fromkeys(
        ["part", "chosen", "prompt", "agreeing", "fork"], lit("other")
    )
    dfs = (
        spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(extra_columns)
        for rows in (chosen, rejected)
    )
    return format_preferences(*dfs, **options).orderBy("conv_id", "part")


def rendered(turns):
    return "".join(f"<{role}>{text}§\n" for role, text in turns)


def test_prompt_is_rendered_once_and_loss_mask_covers_only_responses(spark):
    prefix = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Yes?"), (1, 2, "user", "2+2")]
    chosen = [
        *prefix,
        (1, 3, "assistant", "4🙂"),
        (1, 4, "user", "ok"),
        (1, 5, "assistant", "!"),
    ]
    (pair,) = formatted(spark, chosen, [*prefix, (1, 3, "assistant", "5")]).collect()
    assert pair.prompt == (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nYes?<|im_end|>\n"
        "<|im_start|>user\n2+2<|im_end|>\n<|im_start|>assistant\n"
    )
    assert (pair.prompt_turns, pair.rejected, pair.trainable) == (
        3,
        "5<|im_end|>\n",
        True,
    )
    assert [pair.chosen[start:end] for start, end in pair.chosen_mask] == [
        "4🙂<|im_end|>",
        "!<|im_end|>",
    ]


@pytest.mark.parametrize("part_turns", [1_024, 3, 1])
@pytest.mark.together
def test_concatenated_parts_of_random_pairs_match_reference(spark, part_turns):
    rng = random.Random(1)

    def make_turns(max_turns):
        roles = ["user", "assistant", "assistant"]
        texts = ["", "a", "é\n東", "§"]
        count = rng.randint(0, max_turns)
        return list(zip(rng.choices(roles, k=count), rng.choices(texts, k=count)))

    prefixes = [[("user", "hi"), *make_turns(7)] for _ in range(150)] + [
        [("user", "long")] * 2_500
    ]
    pairs = [(prefix + make_turns(5), prefix + make_turns(5)) for prefix in prefixes]
    chosen, rejected = (
        [
            (conv_id, i, *turn)
            for conv_id, turns in enumerate(side)
            for i, turn in enumerate(turns)
        ]
        for side in zip(*pairs)
    )
    parts_by_conv = defaultdict(list)
    result_df = formatted(
        spark, chosen, rejected, template=TEMPLATE, part_turns=part_turns
    )
    for row in result_df.collect():
        parts_by_conv[row.conv_id].append(row)

    for conv_id, pair in enumerate(pairs):
        prefix_len = len(
            list(takewhile(lambda turns: turns[0] == turns[1], zip(*pair)))
        )
        next_roles = [
            role for side in pair for role, _ in side[prefix_len : prefix_len + 1]
        ]
        prompt = rendered(pair[0][:prefix_len]) + "<assistant>" * (
            next_roles == ["assistant"] * 2
        )
        parts = parts_by_conv[conv_id]
        assert "".join(part.prompt for part in parts) == prompt
        assert sum(part.prompt_turns for part in parts) == prefix_len
        for name, side in zip(("chosen", "rejected"), pair):
            assert prompt + "".join(part[name] for part in parts) == rendered(side)
            masked = [
                part[name][start:end]
                for part in parts
                for start, end in part[f"{name}_mask"]
            ]
            assert masked == [
                f"{text}§" for role, text in side[prefix_len:] if role == "assistant"
            ]


@pytest.mark.together
def test_handles_nulls_ties_duplicates_and_missing_sides(spark):
    shared = [
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, None, "user", "x"),
    ]
    long_text = "long " * 100_000
    chosen = [*shared, *shared, (None, 0, "user", "x"), (2, 0, "assistant", long_text)]
    identical, unmatched = formatted(spark, chosen, shared, template=TEMPLATE).collect()
    assert identical[2:] == (
        3,
        "<unknown>§\n<user>a§\n<user>b§\n",
        "",
        [],
        "",
        [],
        False,
    )
    assert unmatched[2:] == (
        0,
        "",
        f"<assistant>{long_text}§\n",
        [(11, 500_012)],
        "",
        [],
        False,
    )


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark, capsys):
    assert formatted(spark, [], []).collect() == []
    turns_df = spark.range(9).selectExpr(
        "id AS conv_id", "id AS turn", "'user' AS role", "'' AS text"
    )
    format_preferences(turns_df, turns_df).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas"))
