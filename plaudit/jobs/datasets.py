"""Generate labelled review datasets from plans."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull, lit

from plaudit import schemas
from plaudit.jobs.model_calls import fetch_and_store_replies
from plaudit.models import prompts
from plaudit.models.inference import REPLY_SCHEMA, Model, infer
from plaudit.operators import datasets
from plaudit.plans.shapes import run_concurrently
from plaudit.plans.shared_storage import checkpointed, materialised
from plaudit.schemas import INT, LONG, STRING
from plaudit.settings import GenerationConfig
from plaudit.sources.store import Store
from plaudit.sources.tables import TableSpec

_TEXT_SCHEMA = schemas.build_schema(product=STRING, sentiment=STRING, body=STRING)

WRITING_PROMPTS = TableSpec(
    "writing_prompts", schemas.build_schema(plan_id=LONG, prompt=STRING)
)
WRITING_REPLIES = TableSpec(
    "writing_replies",
    schemas.concat_schemas(
        schemas.build_schema(plan_id=LONG, request_no=LONG), REPLY_SCHEMA
    ),
)
UNANSWERED_PLANS = TableSpec(
    "unanswered_plans", schemas.build_schema(plan_id=LONG, reason=STRING)
)
REJECTED_TEXTS = TableSpec(
    "rejected_texts",
    schemas.concat_schemas(
        schemas.build_schema(plan_id=LONG, entry_no=INT, reason=STRING),
        _TEXT_SCHEMA.toNullable(),
    ),
)
LABELLED_REVIEWS = TableSpec(
    "labelled_reviews",
    schemas.concat_schemas(
        schemas.build_schema(plan_id=LONG, entry_no=INT, review_id=LONG), _TEXT_SCHEMA
    ),
)


def assemble_dataset(
    store: Store,
    plans: DataFrame,
    replies: DataFrame,
    catalogue: DataFrame,
    seed: int = 0,
    brief: GenerationConfig = GenerationConfig(),
) -> DataFrame:
    """Shuffle and renumber the texts in recorded replies, and write them as the labelled dataset.

    Each plan's prompt is also stored, so that unanswered plans can be retried.
    """
    id_ranges = datasets.assign_id_ranges(datasets.compute_label_quotas(plans))
    plan_prompts = datasets.writing_prompts(id_ranges, plans, catalogue, brief)
    stored_prompts, parseable_replies = run_concurrently(
        store.spark,
        [
            lambda: store[WRITING_PROMPTS].replace(plan_prompts),
            lambda: materialised(datasets.first_parseable_replies(replies)),
        ],
    )
    texts = datasets.parse_generated_texts(
        parseable_replies.join(stored_prompts, "plan_id", "left_semi")
    )
    texts = materialised(datasets.with_rejection_reason(texts, catalogue))
    valid_texts = texts.filter(isnull("reason"))

    reasons = replies.select(
        "plan_id", lit("unreadable_reply").alias("reason")
    ).distinct()
    unanswered = stored_prompts.join(parseable_replies, "plan_id", "left_anti").join(
        reasons, "plan_id", "left"
    )
    dataset, *_ = run_concurrently(
        store.spark,
        [
            lambda: store[LABELLED_REVIEWS].replace(
                datasets.shuffle_and_number(valid_texts, seed)
            ),
            lambda: store[REJECTED_TEXTS].replace(texts.filter(isnotnull("reason"))),
            lambda: store[UNANSWERED_PLANS].replace(
                unanswered.fillna("no_reply", "reason")
            ),
        ],
    )
    return dataset


def generate_texts(
    store: Store,
    plans: DataFrame,
    catalogue: DataFrame,
    model: Model,
    label: str,
    seed: int | None = None,
    ids_per_request: int = 100,
    brief: GenerationConfig = GenerationConfig(),
) -> DataFrame:
    """Generate a text for every id in every plan; ids with no returned text get a null body.

    A seed randomises the quotas. Replies are stored under the label, so a rerun does not repeat
    paid model calls.
    """
    id_ranges = datasets.assign_id_ranges(datasets.compute_label_quotas(plans, seed))
    requests = checkpointed(datasets.split_ranges(id_ranges, ids_per_request))
    request_prompts = datasets.writing_prompts(requests, plans, catalogue, brief)
    # Prompts are small but expensive to process, so AQE must not coalesce their partitions.
    request_prompts = request_prompts.repartition(
        store.spark.sparkContext.defaultParallelism
    )
    fetch_replies = partial(
        infer,
        model=model,
        reply_schema=prompts.WRITING_REPLY_SCHEMA,
        accept={"type": "array"},
    )
    key_columns = ["plan_id", "request_no"]
    calls_per_save = model.limits.calls_per_save
    replies = fetch_and_store_replies(
        store[WRITING_REPLIES],
        label,
        request_prompts,
        key_columns,
        fetch_replies,
        calls_per_save,
    )
    return datasets.match_texts_to_requests(
        requests, datasets.parse_generated_texts(replies)
    )
