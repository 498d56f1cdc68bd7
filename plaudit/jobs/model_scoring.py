"""Score reviews and identify their products with a language model."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from plaudit import schemas
from plaudit.jobs.model_calls import fetch_and_store_replies
from plaudit.models import prompts
from plaudit.models.inference import REPLY_SCHEMA, Model, infer
from plaudit.operators import scoring
from plaudit.operators.dictionary import resolve_products
from plaudit.plans.shapes import latest_per_key
from plaudit.schemas import LONG
from plaudit.settings import Batching
from plaudit.sources.store import Store
from plaudit.sources.tables import TableSpec

REQUESTS_PER_BUCKET = 50

SCORING_CALLS = TableSpec(
    "scoring_calls",
    schemas.concat_schemas(
        schemas.build_schema(call_id=LONG, review_ids=ArrayType(LONG)), REPLY_SCHEMA
    ),
)


def ask_for_scores(requests: DataFrame, model: Model) -> DataFrame:
    """Send scoring requests to the model, which returns product names as free text.

    Any array is accepted as a reply: entries are validated individually downstream, and a single
    invalid entry must not fail the whole batch.
    """
    return infer(
        requests, model, prompts.SCORING_REPLY_SCHEMA, accept={"type": "array"}
    )


def score_reviews(
    store: Store,
    reviews: DataFrame,
    catalogue: DataFrame,
    model: Model,
    label: str,
    batching: Batching = Batching(),
    template: str = prompts.SCORING_PROMPT,
) -> DataFrame:
    """Return one row per review with its ``product``, ``sentiment_score`` and ``status``.

    Product and score come from the model, and are null unless the status is ``accepted``. Replies
    are stored under the label, so neither reading the result nor rerunning calls the model again.
    """
    requests = _build_requests(reviews, batching, template).select(
        "call_id", "review_ids", "prompt"
    )
    fetch_replies = partial(ask_for_scores, model=model)
    calls_per_save = model.limits.calls_per_save
    replies = fetch_and_store_replies(
        store[SCORING_CALLS],
        label,
        requests,
        ["call_id"],
        fetch_replies,
        calls_per_save,
    )
    calls = scoring.unwrap(replies)

    entries = resolve_products(scoring.entries(calls, ["call_id"]), catalogue)
    validated = scoring.validate_entries(entries, catalogue)
    is_accepted = col("status") == scoring.ACCEPTED
    ranked = validated.withColumn(
        "preference", struct(is_accepted.alias("accepted"), "entry_no")
    )
    deduplicated = latest_per_key(ranked, ["call_id", "review_id"], "preference")

    fallback_status = (
        when(isnull("elements"), "no_reply").otherwise("omitted").alias("unanswered")
    )
    sent = calls.select("call_id", "review_ids", fallback_status)
    sent = sent.select(
        "call_id", "unanswered", explode("review_ids").alias("review_id")
    )
    return sent.join(deduplicated, ["call_id", "review_id"], "left").select(
        "review_id",
        when(is_accepted, col("product")).alias("product"),
        when(is_accepted, col("sentiment_score")).alias("sentiment_score"),
        coalesce("status", "unanswered").alias("status"),
    )


def _build_requests(reviews: DataFrame, batching: Batching, template: str) -> DataFrame:
    """Batch reviews into requests within small hash buckets; unique review ids prevent skew."""
    num_buckets = math.ceil(
        reviews.count() / (batching.reviews_per_request * REQUESTS_PER_BUCKET)
    )
    bucketed = reviews.withColumn(
        "bucket", pmod(xxhash64("review_id"), lit(max(1, num_buckets)))
    )
    position = row_number().over(Window.partitionBy("bucket").orderBy("review_id"))
    numbered = bucketed.withColumns({"position": position, "call_id": col("review_id")})
    return scoring.pack_requests(numbered, "bucket", batching, template)
