"""Request building and reply validation for the scoring model.

An *entry* is one element of a reply. An *answer* is an entry joined to the review it refers to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
    unix_micros,
    when,
)

from plaudit.functions import strict_json
from plaudit.functions.numbers import floor_div, round2
from plaudit.functions.text import fill_template
from plaudit.models.prompts import SCORING_PROMPT
from plaudit.operators.messages import flag_catalogued
from plaudit.plans.ordered import in_order, running_count
from plaudit.plans.shapes import (
    broadcast_if_small,
    with_columns_evaluated_once,
    first_per_key,
    spread,
)
from plaudit.settings import Batching, Credibility

LOWEST_SCORE, HIGHEST_SCORE = 1, 100
UNMATCHED_WEIGHT = 1.0
ACCEPTED = "accepted"

WINDOW_REVIEW_KEY = ["window_start", "review_id"]


def clamp_score(score: Column) -> Column:
    return least(greatest(score, lit(LOWEST_SCORE)), lit(HIGHEST_SCORE)).cast("int")


def credibility_weight(credibility: Credibility = Credibility()) -> Column:
    """Compute the weight from ``verified_purchase`` and ``reviewer_reputation``, to 2 decimals."""
    purchase_factor = when(
        col("verified_purchase"), float(credibility.verified_factor)
    ).otherwise(float(credibility.unverified_factor))
    reputation_factor = 1.0 + col("reviewer_reputation") * float(
        credibility.reputation_step
    )
    return round2(purchase_factor * reputation_factor)


def build_requests(
    batched: DataFrame, batching: Batching = Batching(), template: str = SCORING_PROMPT
) -> DataFrame:
    """Split each window's reviews, in arrival order, into numbered requests of limited size.

    A request's ``call_id`` is the offset of its first review.
    """
    reviews = batched.select(
        col("msg_offset").alias("call_id"), *WINDOW_REVIEW_KEY, "body"
    )
    numbered = in_order(
        reviews, ["window_start"], ["call_id"], position=running_count()
    )
    return pack_requests(numbered, "window_start", batching, template)


def plan_requests(batched: DataFrame, batching: Batching = Batching()) -> DataFrame:
    """Group reviews like ``build_requests``, listing only ``msg_offsets`` to avoid reading text."""
    offsets = batched.select("window_start", "msg_offset")
    numbered = in_order(
        offsets, ["window_start"], ["msg_offset"], position=running_count()
    )
    return numbered.groupBy("window_start", _request_no(batching)).agg(
        F.min("msg_offset").alias("call_id"),
        sort_array(collect_list("msg_offset")).alias("msg_offsets"),
    )


def render_planned_requests(
    planned: DataFrame, sent: DataFrame, template: str = SCORING_PROMPT
) -> DataFrame:
    """Return the ``call_id``, ``window_start`` and rendered ``prompt`` of each planned request."""
    offsets = planned.select("call_id", explode("msg_offsets").alias("msg_offset"))
    prompt = fill_template(
        template, REVIEWS=to_json(_collect_prompt_reviews("msg_offset"))
    )
    requests = sent.join(offsets, "msg_offset").groupBy("call_id", "window_start")
    return requests.agg(prompt.alias("prompt"))


def pack_requests(
    numbered: DataFrame, batch_col: str, batching: Batching, template: str
) -> DataFrame:
    """Group each batch's reviews into requests by ``position``, keeping the minimum ``call_id``.

    The payload contains only IDs and text, so the model never sees a submitted label or product.
    The prompt is the template with ``{REVIEWS}`` replaced by the payload.
    """
    requests = numbered.groupBy(batch_col, _request_no(batching)).agg(
        F.min("call_id").alias("call_id"),
        _collect_prompt_reviews("position").alias("reviews"),
    )
    return requests.select(
        "call_id",
        batch_col,
        "request_no",
        col("reviews")["id"].alias("review_ids"),
        to_json("reviews").alias("payload"),
    ).withColumn("prompt", fill_template(template, REVIEWS=col("payload")))


def unwrap(replies: DataFrame) -> DataFrame:
    """Parse the JSON array in each envelope into ``elements``, which is null if parsing fails."""
    strict_json.allow_duplicate_keys(replies.sparkSession)
    with_text = with_columns_evaluated_once(
        spread(replies), _text=strict_json.extract_reply_text(col("envelope"))
    )
    return with_columns_evaluated_once(
        with_text, elements=strict_json.parse_array(col("_text"))
    ).drop("_text")


def filter_unparseable(parsed: DataFrame) -> DataFrame:
    """Return the replies that contain no JSON array, each with a failure ``reason``."""
    reason = (
        when(isnull("envelope"), "failed_call")
        .when(strict_json.extract_reply_text(col("envelope")).isNull(), "bad_envelope")
        .otherwise("bad_text")
    )
    return (
        parsed.filter(isnull("elements")).drop("elements").withColumn("reason", reason)
    )


def entries(
    parsed: DataFrame, passthrough_cols: Sequence[str] = ("call_id", "window_start")
) -> DataFrame:
    """Explode parsed replies into one row per element. Missing or mistyped fields are null."""
    element = col("element")
    return parsed.select(
        *passthrough_cols, posexplode("elements").alias("index", "element")
    ).select(
        *passthrough_cols,
        (col("index") + 1).alias("entry_no"),
        strict_json.field(element, "id", "bigint").alias("review_id"),
        strict_json.field(element, "product", "string").alias("product"),
        strict_json.field(element, "sentimentScore", "int").alias("sentiment_score"),
    )


def sent_reviews(
    batched: DataFrame, credibility: Credibility = Credibility()
) -> DataFrame:
    """Select the review columns and weight that must be retained until the model replies."""
    weight = credibility_weight(credibility).alias("weight")
    return batched.select(
        "msg_offset", *WINDOW_REVIEW_KEY, "body", weight, "reviewed_at"
    )


def deduplicate_sent(sent: DataFrame) -> DataFrame:
    """Deduplicate reviews by ID within each batch, keeping the first to arrive."""
    return first_per_key(sent, WINDOW_REVIEW_KEY, "msg_offset")


def validate_entries(reply_entries: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add an entry-level ``status``: ``unknown_product``, ``bad_score`` or ``accepted``."""
    status = (
        when(~col("catalogued"), "unknown_product")
        .when(col("sentiment_score").between(LOWEST_SCORE, HIGHEST_SCORE), ACCEPTED)
        .otherwise("bad_score")
    )
    return (
        flag_catalogued(reply_entries, catalogue)
        .withColumn("status", status)
        .drop("catalogued")
    )


def match_answers(
    reply_entries: DataFrame, sent: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Join each entry to its review's offset, text, weight and timestamp, and add a ``status``.

    An ID that is not in the reply's own batch gets the status ``unknown_id``. The model-assigned
    product takes precedence over the submitted product.
    """
    # Spark splits a skewed join only if both sides are shuffled specifically for that join. The
    # reviews are already partitioned by the deduplication key, so use a derived join key to force
    # a shuffle.
    window_key = unix_micros("window_start")
    reviews = (
        deduplicate_sent(sent).withColumn("window", window_key).drop("window_start")
    )
    validated = validate_entries(reply_entries, catalogue).withColumn(
        "window", window_key
    )
    joined = validated.join(reviews, ["window", "review_id"], "left")
    return joined.select(
        *reply_entries.columns,
        "msg_offset",
        "body",
        coalesce("weight", lit(UNMATCHED_WEIGHT)).alias("weight"),
        "reviewed_at",
        when(isnull("msg_offset"), "unknown_id")
        .otherwise(col("status"))
        .alias("status"),
    )


def answered_windows(parsed: DataFrame) -> DataFrame:
    """Return the batch windows that have a parseable reply, even an empty one."""
    valid_replies = parsed.filter(isnotnull("elements"))
    return broadcast_if_small(valid_replies.select("window_start").distinct())


def with_scoring_outcome(
    sent: DataFrame, answers: DataFrame, answered: DataFrame
) -> DataFrame:
    """Add a ``scored`` flag to each sent review, with a ``reason`` if it was not scored.

    The reason is ``no_reply`` if its batch is not among the ``answered`` windows, ``rejected`` if
    the model returned only invalid answers for it, and ``omitted`` otherwise.
    """
    acceptance_flags = answers.groupBy(*WINDOW_REVIEW_KEY).agg(
        bool_or(col("status") == ACCEPTED).alias("accepted")
    )
    joined = (
        deduplicate_sent(sent)
        .join(acceptance_flags, WINDOW_REVIEW_KEY, "left")
        .join(answered.withColumn("answered", lit(True)), "window_start", "left")
    )
    reason = (
        when(isnull("answered"), "no_reply")
        .when(isnull("accepted"), "omitted")
        .when(~col("accepted"), "rejected")
    )
    is_scored = col("accepted").eqNullSafe(True)
    return joined.select(
        *sent.columns, is_scored.alias("scored"), reason.alias("reason")
    )


def unscored(sent: DataFrame, answers: DataFrame, answered: DataFrame) -> DataFrame:
    """Return the sent reviews that have no accepted answer, for use as a retry queue."""
    return (
        with_scoring_outcome(sent, answers, answered)
        .filter(~col("scored"))
        .drop("scored")
    )


def _request_no(batching: Batching) -> Column:
    return (floor_div(col("position") - 1, batching.reviews_per_request) + 1).alias(
        "request_no"
    )


def _collect_prompt_reviews(order: str) -> Column:
    keyed_review = struct(
        order, struct(col("review_id").alias("id"), "body").alias("review")
    )
    return sort_array(collect_list(keyed_review))["review"]
