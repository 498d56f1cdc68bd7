"""Build preference pairs for training: a shared prompt with a chosen and a rejected completion.

Uses only native Spark expressions and shuffles the texts once. Very long conversations are split
into *parts* with a bounded number of turns, so no single task has to collect a whole one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from plaudit.llm.corpus import valid_text
from plaudit.plans.shapes import broadcast_if_small, with_columns_evaluated_once

PART_TURNS = 1_024
SIDES = ("chosen", "rejected")

_SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"


@dataclass(frozen=True)
class ChatTemplate:
    """The format used to render turns (ChatML by default) and the role the model is trained on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    between_turns: str = "\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def header(self, role: Column) -> Column:
        return concat(lit(self.before_role), role, lit(self.after_role))

    def body(self, turn: Column) -> Column:
        return concat(turn["text"], lit(self.end_of_turn))

    def rendered(self, turns: Column) -> Column:
        def render_turn(turn: Column) -> Column:
            return concat(
                self.header(turn["role"]), self.body(turn), lit(self.between_turns)
            )

        return array_join(transform(turns, render_turn), "")

    def loss_spans(self, turns: Column, start_offset: Column) -> Column:
        """Return the spans of the trained role's rendered turn bodies, shifted by ``start_offset``."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["offset"] + length(self.header(turn["role"]))
            end = start + length(self.body(turn))
            span = struct(start.alias("start"), end.alias("end"))
            extended_spans = array_append(acc["spans"], span)
            spans = when(turn["role"] == self.trained_role, extended_spans).otherwise(
                acc["spans"]
            )
            return struct(
                (end + len(self.between_turns)).alias("offset"), spans.alias("spans")
            )

        empty_spans = array().cast(_SPANS_TYPE).alias("spans")
        initial = struct(start_offset.cast("long").alias("offset"), empty_spans)
        return aggregate(turns, initial, accumulate_spans, lambda acc: acc["spans"])


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Build preference pairs from two tables of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``prompt`` is the longest common prefix of turns, compared by role and text, followed by the
    next turn's header if that turn has the trained role on both sides. ``prompt_turns`` is the
    number of turns in the prefix. ``chosen`` and ``rejected`` hold the remainder of each side, so
    prompt plus completion is the full rendered conversation. ``chosen_mask`` and ``rejected_mask``
    list the zero-based character spans of each completion that contribute to the loss: the trained
    role's texts and their end-of-turn markers. A row is ``trainable`` if both masks are non-empty.

    Returns one row per ``conv_id`` and ``part``. Turns are numbered from 0, and each part covers
    ``part_turns`` turn numbers. Concatenate the parts in order to get the full prompt and
    completions.

    A null text is treated as empty, and a null role as the template's ``missing_role``. Rows with a
    null id or turn are dropped. Identical rows are deduplicated, and distinct rows with the same
    turn number are ordered by role and text. Identical sides produce empty completions. A missing
    side produces an empty prompt and an empty completion for that side.
    """
    turns = _assign_turns_to_parts(chosen, "chosen", template, part_turns).unionByName(
        _assign_turns_to_parts(rejected, "rejected", template, part_turns),
        allowMissingColumns=True,
    )
    first_parts = _parts(turns.filter(col("part") == 0))
    return _render_parts(first_parts.unionByName(_get_later_parts(turns)), template)


def _assign_turns_to_parts(
    turns: DataFrame, side: str, template: ChatTemplate, part_turns: int
) -> DataFrame:
    turn_number = col("turn").cast("long")
    role = coalesce(col("role").cast("string"), lit(template.missing_role))
    return turns.dropna(subset=["conv_id", "turn"]).select(
        "conv_id",
        greatest(floor(turn_number / part_turns), lit(0)).alias("part"),
        struct(turn_number.alias("turn"), role.alias("role"), valid_text()).alias(side),
    )


def _parts(turns: DataFrame) -> DataFrame:
    """Collect each side's sorted turns per part, with their common prefix length as ``agreeing``."""

    def turns_match(left: Column, right: Column) -> Column:
        return left["role"].eqNullSafe(right["role"]) & left["text"].eqNullSafe(
            right["text"]
        )

    sorted_turns = (sort_array(collect_set(side)).alias(side) for side in SIDES)
    prefix_length = (
        array_position(array_append(zip_with(*SIDES, turns_match), False), False) - 1
    )
    parts = turns.groupBy("conv_id", "part").agg(*sorted_turns)
    return with_columns_evaluated_once(parts, agreeing=prefix_length.cast("int"))


def _get_later_parts(turns: DataFrame) -> DataFrame:
    """Return the parts after the first, with a null ``agreeing`` if an earlier part diverged.

    Few conversations are long enough to have such parts.
    """
    long_conv_ids = turns.filter(col("part") > 0).select("conv_id").distinct()
    parts = _parts(
        turns.join(broadcast_if_small(long_conv_ids), "conv_id", "left_semi")
    )
    diverges = col("agreeing") < greatest(*map(size, SIDES))
    divergences = (
        parts.filter(diverges).groupBy("conv_id").agg(F.min("part").alias("fork"))
    )
    # Renaming the join key forces a separate shuffle, which lets Spark split a skewed join.
    divergences = with_columns_evaluated_once(divergences, forked=col("conv_id")).drop(
        "conv_id"
    )
    prefix_length = when(col("fork") < col("part"), None).otherwise(col("agreeing"))
    later_parts = parts.filter(col("part") > 0).join(
        divergences, col("conv_id") == col("forked"), "left"
    )
    return later_parts.withColumn("agreeing", prefix_length).drop(*divergences.columns)


def _render_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render the prompt, completions and loss masks of each part.

    ``agreeing`` is null for parts that come entirely after the prompt.
    """
    prefix_length = zeroifnull("agreeing")
    role = lit(template.trained_role)
    chosen_role, rejected_role = (get(side, "agreeing")["role"] for side in SIDES)
    both_trained_role = (chosen_role == role) & (rejected_role == role)
    generation_prompt = when(both_trained_role, template.header(role)).otherwise("")
    prompt = concat(
        template.rendered(F.slice("chosen", 1, prefix_length)), generation_prompt
    )

    columns = {"prompt_turns": prefix_length, "prompt": prompt}
    for side in SIDES:
        completion_turns = F.slice(side, prefix_length + 1, size(side))
        columns[side] = substr(
            template.rendered(completion_turns), length(generation_prompt) + 1
        )
        columns[f"{side}_mask"] = template.loss_spans(
            completion_turns, -length(generation_prompt)
        )
    pairs = parts.select(
        "conv_id", "part", *(expr.alias(name) for name, expr in columns.items())
    )
    return pairs.withColumn(
        "trainable", least(*(size(f"{side}_mask") for side in SIDES)) > 0
    )
