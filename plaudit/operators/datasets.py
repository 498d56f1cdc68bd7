"""Labelled review dataset generation: from plans to quotas, id ranges, prompts and validated texts.

A plan requests ``review_count`` texts, split evenly across its *mixes*. A mix specifies a product
and the percentages of its texts that should be positive and neutral; the rest are negative. Windows
here run over one plan's ranges or one reply's elements, each of which came from a single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    arrays_zip,
    asc_nulls_first,
    call_function,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    forall,
    greatest,
    inline,
    isnotnull,
    isnull,
    last,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from plaudit import schemas
from plaudit.functions import strict_json
from plaudit.functions.numbers import floor_div
from plaudit.functions.text import fill_template
from plaudit.models import prompts
from plaudit.operators.messages import flag_catalogued
from plaudit.operators.scoring import unwrap
from plaudit.plans.ordered import in_order, running_sum
from plaudit.plans.shapes import first_per_key
from plaudit.settings import GenerationConfig

DROP_STAGE = "SENTIMENT_DROP"
REVIEWS_PER_JITTER_STEP = 20
RANGE_KEY = ["plan_id", "mix_no", "sentiment"]

_GENERATED_TEXT_FIELDS = ("product", "sentiment", "body")
_REQUESTS_PER_PAGE = 1_000


def compute_label_quotas(plans: DataFrame, seed: int | None = None) -> DataFrame:
    """Compute each label's ``base`` count and ``quota``: three rows per mix of every complete plan.

    Without a seed the two are equal. With one, the positive and neutral quotas are jittered by up
    to 5% of the mix size (or 1, if larger), so that datasets do not all have the same label
    distribution. The jitter is a hash of the row, so it does not depend on partitioning.
    """
    mixes = _explode_mixes(plans)
    size = col("size")
    max_jitter = greatest(floor_div(size, REVIEWS_PER_JITTER_STEP), lit(1))

    def get_base_count(pct_col: str) -> Column:
        return _clamp_non_negative(floor_div(size * col(pct_col) + 50, 100))

    def get_jittered_count(pct_col: str) -> Column:
        if seed is None:
            return get_base_count(pct_col)
        row_hash = xxhash64(lit(seed), "plan_id", "mix_no", lit(pct_col))
        return _clamp_non_negative(
            get_base_count(pct_col) + pmod(row_hash, 2 * max_jitter + 1) - max_jitter
        )

    def build_label_counts(positive: Column, neutral: Column) -> Column:
        return array(positive, neutral, _clamp_non_negative(size - positive - neutral))

    per_label = arrays_zip(
        lit(list(schemas.SENTIMENTS)),
        build_label_counts(
            get_base_count("positive_pct"), get_base_count("neutral_pct")
        ),
        build_label_counts(
            get_jittered_count("positive_pct"), get_jittered_count("neutral_pct")
        ),
    )
    quotas = mixes.select("*", inline(per_label).alias("sentiment", "base", "quota"))
    return quotas.select(*RANGE_KEY, "product", "base", "quota")


def assign_id_ranges(quotas: DataFrame) -> DataFrame:
    """Assign consecutive id ranges to each plan's quotas above 0, ordered by mix and then label."""
    label_no = array_position(lit(list(schemas.SENTIMENTS)), col("sentiment"))
    last_id = F.sum("quota").over(
        Window.partitionBy("plan_id").orderBy("mix_no", label_no)
    )
    return quotas.filter(col("quota") > 0).select(
        *RANGE_KEY,
        "product",
        "quota",
        (last_id - col("quota") + 1).alias("first_id"),
        last_id.alias("last_id"),
    )


def split_ranges(ranges: DataFrame, ids_per_request: int) -> DataFrame:
    """Split each plan's id ranges at ``request_no`` boundaries to limit reply size."""
    first_index, last_index = (
        floor_div(col(name) - 1, ids_per_request) for name in ("first_id", "last_id")
    )
    page_start = col("page") * _REQUESTS_PER_PAGE
    pages = sequence(
        floor_div(first_index, _REQUESTS_PER_PAGE),
        floor_div(last_index, _REQUESTS_PER_PAGE),
    )
    request_indices = sequence(
        greatest(first_index, page_start),
        least(last_index, page_start + _REQUESTS_PER_PAGE - 1),
    )
    # Explode into pages and repartition first, so that one very large range does not cause skew.
    paged = ranges.withColumn("page", explode(pages)).repartition("plan_id", "page")
    id_offset = col("index") * ids_per_request
    return paged.withColumn("index", explode(request_indices)).select(
        *RANGE_KEY,
        "product",
        (col("index") + 1).alias("request_no"),
        greatest("first_id", id_offset + 1).alias("first_id"),
        least("last_id", id_offset + ids_per_request).alias("last_id"),
    )


def writing_prompts(
    ranges: DataFrame,
    plans: DataFrame,
    catalogue: DataFrame,
    config: GenerationConfig = GenerationConfig(),
    template: str = prompts.WRITING_PROMPT,
) -> DataFrame:
    """Build a prompt listing the id ranges of each plan, or of each request if ranges are split.

    In ``DROP_STAGE`` plans, the negative texts of the most negative mix get ``config.cause``.
    """
    keys = [name for name in ("plan_id", "request_no") if name in ranges.columns]
    negative_pcts = col("mixes.negative_pct")
    most_negative_mix_no = array_position(negative_pcts, array_max(negative_pcts))
    drop_mix_no = when(col("stage") == DROP_STAGE, most_negative_mix_no)
    sentiment_drops = plans.select("plan_id", drop_mix_no.alias("dropped"))
    has_cause = (col("mix_no") == col("dropped")) & (col("sentiment") == "NEGATIVE")
    range_spec = struct(
        "first_id",
        "last_id",
        "product",
        coalesce("title", "product").alias("title"),
        "sentiment",
        when(has_cause, config.cause).alias("cause"),
    )
    prompt = fill_template(
        template,
        STYLES=lit("; ".join(config.styles)),
        REVIEW_COUNT=F.sum(col("last_id") - col("first_id") + 1).cast("string"),
        DISTRIBUTION=to_json(
            sort_array(collect_list(range_spec)), {"ignoreNullFields": "true"}
        ),
    )
    ranges_with_titles = ranges.join(
        catalogue.select("product", "title"), "product", "left"
    )
    return (
        ranges_with_titles.join(sentiment_drops, "plan_id")
        .groupBy(*keys)
        .agg(prompt.alias("prompt"))
    )


def first_parseable_replies(replies: DataFrame) -> DataFrame:
    """Return each plan's first reply that parses as a JSON array."""
    parseable = unwrap(replies).filter(isnotnull("elements")).drop("elements")
    return first_per_key(parseable, ["plan_id"], "reply_id")


def parse_generated_texts(replies: DataFrame) -> DataFrame:
    """Explode replies into one row per element. Missing or wrongly typed fields are null."""
    keys = [name for name in ("plan_id", "request_no") if name in replies.columns]
    element = col("element")
    elements = unwrap(replies).select(
        *keys, posexplode("elements").alias("index", "element")
    )
    return elements.select(
        *keys,
        (col("index") + 1).alias("entry_no"),
        strict_json.field(element, "id", "bigint").alias("text_id"),
        *(
            strict_json.field(element, name, "string").alias(name)
            for name in _GENERATED_TEXT_FIELDS
        ),
    )


def with_rejection_reason(texts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add the ``reason`` a generated text fails validation, or null if it is valid."""
    has_valid_label = col("sentiment").isin(*schemas.SENTIMENTS).eqNullSafe(True)
    reason = (
        when(isnull("body"), "missing_body")
        .when(~col("catalogued"), "unknown_product")
        .when(~has_valid_label, "unknown_sentiment")
    )
    return (
        flag_catalogued(texts, catalogue)
        .withColumn("reason", reason)
        .drop("catalogued")
    )


def shuffle_and_number(texts: DataFrame, seed: int) -> DataFrame:
    """Assign a sequential ``review_id`` from 1, ordered by plan and then by a seeded hash."""
    plan_counts = texts.groupBy("plan_id").count()
    running_totals = in_order(
        plan_counts, [], ["plan_id"], total=running_sum(col("count"))
    )
    offsets = running_totals.select(
        "plan_id", (col("total") - col("count")).alias("earlier")
    )
    row_hash = xxhash64(lit(seed), "plan_id", "entry_no")
    row_number = F.row_number().over(
        Window.partitionBy("plan_id").orderBy(row_hash, "entry_no")
    )
    numbered = texts.join(offsets, "plan_id").withColumn(
        "review_id", col("earlier") + row_number
    )
    return numbered.select("plan_id", "entry_no", "review_id", *_GENERATED_TEXT_FIELDS)


def match_texts_to_requests(requests: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each requested id to its first text with matching product and label, or a null body."""
    requested = requests.withColumn("text_id", explode(sequence("first_id", "last_id")))
    join_keys = ["plan_id", "request_no", "text_id", "product", "sentiment"]
    deduplicated = first_per_key(texts.dropna(), join_keys, "entry_no")
    return requested.join(deduplicated, join_keys, "left").select(
        "plan_id", "text_id", *_GENERATED_TEXT_FIELDS
    )


def audit_generated_texts(ranges: DataFrame, texts: DataFrame) -> DataFrame:
    """Count the ids returned for each range, and those that match its product and label.

    Ranges and texts are unioned and sorted by id, so each text is only compared with the range
    that precedes it.
    """
    range_spec = struct("mix_no", "sentiment", "product", "quota", "last_id")
    range_starts = ranges.select(
        "plan_id", col("first_id").alias("text_id"), range_spec.alias("order")
    )
    combined = range_starts.unionByName(
        texts.dropna(subset="text_id")
        .withColumn("has_body", isnotnull("body"))
        .drop("body"),
        allowMissingColumns=True,
    )
    id_window = Window.partitionBy("plan_id").orderBy(
        "text_id", asc_nulls_first("entry_no")
    )
    forward_filled = combined.withColumn(
        "order", last("order", ignorenulls=True).over(id_window)
    )

    text_id = when(isnotnull("entry_no"), col("text_id"))
    matches_spec = (
        col("has_body")
        & (col("product") == col("order.product"))
        & (col("sentiment") == col("order.sentiment"))
    )
    return (
        forward_filled.filter(col("text_id") <= col("order.last_id"))
        .groupBy(
            "plan_id", "order.mix_no", "order.sentiment", "order.product", "order.quota"
        )
        .agg(
            count_distinct(text_id).alias("delivered"),
            count_distinct(when(matches_spec, text_id)).alias("matching"),
        )
        .withColumn("missing", col("quota") - col("delivered"))
    )


def _explode_mixes(plans: DataFrame) -> DataFrame:
    """Explode plans into one row per mix with its text count as ``size``, skipping incomplete plans."""

    def is_complete(mix: Column) -> Column:
        return array_min(
            array(*(mix[name].isNotNull() for name in schemas.LABEL_MIX.names))
        )

    complete_plans = plans.filter(
        (col("review_count") >= 0) & forall("mixes", is_complete)
    )
    mixes = complete_plans.withColumn("mix_count", F.size("mixes")).select(
        "plan_id",
        "review_count",
        "mix_count",
        posexplode("mixes").alias("index", "mix"),
    )
    size = call_function("div", col("review_count"), col("mix_count")).alias("size")
    return mixes.select("plan_id", (col("index") + 1).alias("mix_no"), size, "mix.*")


def _clamp_non_negative(value: Column) -> Column:
    return greatest(value, lit(0))
