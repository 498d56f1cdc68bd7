"""Build the scored log and the retry queue from reviews and model replies.

Replies are validated on ids and numeric columns. Review bodies are joined last, and only for
accepted answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    now,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType

from plaudit import schemas
from plaudit.jobs.ingest import REASON_SCHEMA
from plaudit.jobs.model_calls import fetch_and_store_replies
from plaudit.jobs.model_scoring import ask_for_scores
from plaudit.models.inference import Model
from plaudit.operators import messages, scoring
from plaudit.operators.dictionary import resolve_products
from plaudit.plans.ordered import in_order, running_sum
from plaudit.plans.shapes import broadcast_if_small, run_concurrently
from plaudit.plans.shared_storage import checkpointed, materialised
from plaudit.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP
from plaudit.settings import Batching
from plaudit.sources.store import Store
from plaudit.sources.tables import TableSpec

SENT_REVIEW_SCHEMA = schemas.build_schema(
    msg_offset=LONG,
    window_start=TIMESTAMP,
    review_id=LONG,
    body=STRING,
    weight=DOUBLE,
    reviewed_at=TIMESTAMP,
)
DECODED_MESSAGES = TableSpec(
    "decoded_messages",
    schemas.concat_schemas(
        schemas.REVIEW_MESSAGES,
        schemas.REVIEWS,
        schemas.build_schema(window_start=TIMESTAMP, weight=DOUBLE),
        REASON_SCHEMA,
    ).toNullable(),
)
SCORING_REQUESTS = TableSpec(
    "scoring_requests",
    schemas.build_schema(
        call_id=LONG, window_start=TIMESTAMP, msg_offsets=ArrayType(LONG)
    ),
)
SCORING_REPLIES = TableSpec(
    "scoring_replies",
    schemas.concat_schemas(
        schemas.SCORING_REPLIES,
        schemas.build_schema(attempts=INT, error=STRING, optional={"error"}),
    ),
)
UNREADABLE_REPLIES = TableSpec(
    "unreadable_replies", schemas.concat_schemas(schemas.SCORING_REPLIES, REASON_SCHEMA)
)
REJECTED_ENTRIES = TableSpec(
    "rejected_entries",
    schemas.build_schema(
        call_id=LONG,
        entry_no=INT,
        review_id=LONG,
        product=STRING,
        sentiment_score=INT,
        reason=STRING,
        optional={"review_id", "product", "sentiment_score"},
    ),
)
SCORED_LOG = TableSpec("scored_reviews", schemas.SCORED_REVIEWS)
RETRY_QUEUE = TableSpec(
    "retry_queue",
    schemas.concat_schemas(SENT_REVIEW_SCHEMA, REASON_SCHEMA.toNullable()),
    key="msg_offset",
)
SCORING_TABLES = (
    DECODED_MESSAGES,
    SCORING_REQUESTS,
    SCORING_REPLIES,
    UNREADABLE_REPLIES,
    REJECTED_ENTRIES,
    SCORED_LOG,
    RETRY_QUEUE,
)


def select_sent_reviews(decoded: DataFrame) -> DataFrame:
    return messages.filter_valid(decoded).select(*SENT_REVIEW_SCHEMA.names)


def record_requests(
    store: Store, sent: DataFrame, label: str, batching: Batching = Batching()
) -> DataFrame:
    return store[SCORING_REQUESTS].append(scoring.plan_requests(sent, batching), label)


def call_model(
    store: Store, requests: DataFrame, sent: DataFrame, model: Model, label: str
) -> DataFrame:
    """Call the model and store its replies before use, so rerunning a load makes no new calls."""

    def fetch_replies(prompts: DataFrame) -> DataFrame:
        return ask_for_scores(prompts, model).withColumn("replied_at", now())

    num_partitions = store.spark.sparkContext.defaultParallelism
    prompts = scoring.render_planned_requests(requests, sent).repartition(
        num_partitions
    )
    calls_per_save = model.limits.calls_per_save
    return fetch_and_store_replies(
        store[SCORING_REPLIES],
        label,
        prompts,
        ["call_id"],
        fetch_replies,
        calls_per_save,
    )


def apply_replies(
    store: Store,
    sent: DataFrame,
    sent_earlier: DataFrame,
    catalogue: DataFrame,
    label: str,
    replies: DataFrame,
    by_name: bool = False,
    is_retry: bool = False,
) -> None:
    """Validate replies against the reviews in their windows, sent in this load or an earlier one.

    Accepted answers go to the scored log, unparseable replies and rejected entries to quarantine,
    and reviews that are still unscored to the retry queue. An answer's product must be a catalogue
    code, unless ``by_name`` is set to resolve it by name.

    In a retry, only a review's first valid answer is accepted, and queued reviews that were not
    resent keep their reason.
    """
    parsed_replies = checkpointed(scoring.unwrap(replies))
    answered_windows = scoring.answered_windows(parsed_replies)
    prior_reviews = _filter_to_load_windows(sent_earlier, sent, parsed_replies)
    candidates = sent.unionByName(prior_reviews)

    entries = _assign_entry_seqs(parsed_replies, _get_last_seq(store, before=label))
    if by_name:
        entries = resolve_products(entries, catalogue)
    answers = materialised(
        scoring.match_answers(entries, candidates, catalogue).drop("body")
    )
    queued = retry_queue(store, before=label)
    if is_retry:
        answers = materialised(_flag_duplicate_answers(answers))
        queued = queued.join(candidates, "msg_offset", "left_semi")

    is_accepted = col("status") == scoring.ACCEPTED
    accepted = answers.filter(is_accepted).withColumnRenamed("replied_at", "scored_at")
    scored = candidates.select("msg_offset", "body").join(accepted, "msg_offset")
    rejected = answers.filter(~is_accepted).withColumnRenamed("status", "reason")
    new_reviews = sent.join(prior_reviews, scoring.WINDOW_REVIEW_KEY, "left_anti")
    run_concurrently(
        store.spark,
        [
            lambda: store[SCORED_LOG].append(scored, label),
            lambda: store[REJECTED_ENTRIES].append(rejected, label),
            lambda: store[UNREADABLE_REPLIES].append(
                scoring.filter_unparseable(parsed_replies), label
            ),
            lambda: _update_retry_queue(
                store, queued, new_reviews, answers, answered_windows, label
            ),
        ],
    )


def retry_queue(store: Store, before: str | None = None) -> DataFrame:
    """Return the reviews that were sent for scoring and have no accepted answer yet."""
    return store[RETRY_QUEUE].read(before).filter(isnotnull("reason"))


def _assign_entry_seqs(parsed_replies: DataFrame, last_seq: int) -> DataFrame:
    """Number reply entries sequentially after ``last_seq``, sorting only the per-call counts."""
    entry_count = coalesce(array_size("elements"), lit(0))
    counts = parsed_replies.select("call_id", entry_count.alias("count"))
    totals = in_order(counts, [], ["call_id"], total=running_sum(col("count")))
    seq_offsets = totals.select(
        "call_id", (last_seq + col("total") - col("count")).alias("seq")
    )
    calls = parsed_replies.join(broadcast_if_small(seq_offsets), "call_id")
    entries = scoring.entries(calls, ["call_id", "window_start", "replied_at", "seq"])
    return entries.withColumn("seq", col("seq") + col("entry_no"))


def _flag_duplicate_answers(answers: DataFrame) -> DataFrame:
    """Set the status to ``repeated`` for all but the first accepted answer of each review."""
    is_accepted = col("status") == scoring.ACCEPTED
    first_seqs = (
        answers.filter(is_accepted).groupBy("msg_offset").agg(F.min("seq").alias("seq"))
    )
    flagged = answers.join(
        first_seqs.select("seq", lit(True).alias("is_first")), "seq", "left"
    )
    status = when(is_accepted & isnull("is_first"), "repeated").otherwise(col("status"))
    return flagged.withColumn("status", status).drop("is_first")


def _update_retry_queue(
    store: Store,
    queued: DataFrame,
    sent: DataFrame,
    answers: DataFrame,
    answered_windows: DataFrame,
    label: str,
) -> None:
    """Enqueue new unscored reviews and re-evaluate queued reviews in answered windows.

    Upserting a null reason removes a review from the queue.
    """
    to_recheck = queued.join(answered_windows, "window_start", "left_semi")
    candidates = to_recheck.withColumnRenamed("reason", "earlier").unionByName(
        sent, allowMissingColumns=True
    )
    outcomes = scoring.with_scoring_outcome(candidates, answers, answered_windows)
    updates = outcomes.filter(~col("scored") | isnotnull("earlier"))
    is_still_rejected = (col("reason") == "omitted") & (col("earlier") == "rejected")
    reason = when(is_still_rejected, col("earlier")).otherwise(col("reason"))
    store[RETRY_QUEUE].upsert(updates.withColumn("reason", reason), label)


def _filter_to_load_windows(
    prior_reviews: DataFrame, sent: DataFrame, replies: DataFrame
) -> DataFrame:
    """Filter prior reviews to this load's windows. The range predicate enables file skipping."""
    if not prior_reviews.inputFiles():
        return prior_reviews
    windows = sent.select("window_start").union(replies.select("window_start"))
    windows = materialised(windows.distinct())
    start_micros = unix_micros("window_start")
    bounds = windows.agg(F.min(start_micros), F.max(start_micros)).first()
    min_start, max_start = (
        timestamp_micros(lit(bound).cast("long")) for bound in bounds
    )
    in_range = prior_reviews.filter(col("window_start").between(min_start, max_start))
    return in_range.join(broadcast_if_small(windows), "window_start", "left_semi")


def _get_last_seq(store: Store, before: str) -> int:
    log = store[SCORED_LOG]
    for label in reversed(log.labels()):
        if label != before and (
            last_seq := log.read_load(label).agg(F.max("seq")).first()[0]
        ):
            return last_seq
    return 0
