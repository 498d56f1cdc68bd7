"""Review scoring queries: request building, reply parsing, model inference and lexicon scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plaudit import schemas
from plaudit.jobs import analysis
from plaudit.jobs.model_calls import fetch_and_store_replies
from plaudit.jobs.model_scoring import score_reviews
from plaudit.models import offline, prompts
from plaudit.models.inference import REPLY_SCHEMA, Model, answer_field, infer
from plaudit.operators import dictionary, messages, scoring
from plaudit.plans.shapes import spread
from plaudit.plans.shared_storage import checkpointed
from plaudit.queries.inputs import load_valid_reviews
from plaudit.settings import Batching
from plaudit.sources.archive import compute_load_label, load
from plaudit.sources.store import Store
from plaudit.sources.tables import TableSpec

LENGTH_REPLIES = TableSpec(
    "length_replies",
    schemas.concat_schemas(schemas.build_schema(review_id=schemas.LONG), REPLY_SCHEMA),
)


def scoring_payload(
    spark: SparkSession,
    folder: str,
    batching: Batching = Batching(),
    template: str = prompts.SCORING_PROMPT,
) -> DataFrame:
    """Build size-limited scoring requests that expose only review ids and text to the model."""
    batched_df = messages.with_window_start(load_valid_reviews(spark, folder), batching)
    requests_df = scoring.build_requests(batched_df, batching, template).drop("call_id")
    return requests_df.withColumn("request_no", col("request_no").cast("int"))


def parse_replies(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Parse model replies into one row per answer, quarantining unparseable replies."""
    parsed_df = checkpointed(scoring.unwrap(load(spark, folder, "scoring_replies")))
    quarantine = Store(spark, output)[analysis.UNREADABLE_REPLIES]
    quarantine.append(
        scoring.filter_unparseable(parsed_df),
        compute_load_label(spark, folder, ["scoring_replies"]),
    )
    return scoring.entries(parsed_df).select(
        "call_id", "entry_no", "window_start", "review_id", "product", "sentiment_score"
    )


def enrich_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each answer and join it to its batch's review to add text, timestamp and weight."""
    sent_df = scoring.sent_reviews(
        messages.with_window_start(load_valid_reviews(spark, folder))
    )
    entries_df = scoring.entries(scoring.unwrap(load(spark, folder, "scoring_replies")))
    answers_df = scoring.match_answers(
        entries_df, sent_df, load(spark, folder, "products")
    )
    return answers_df.drop("window_start", "msg_offset")


def unscored_reviews(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Overwrite the retry queue with the unscored reviews and their failure reasons."""
    sent_df = scoring.sent_reviews(
        messages.with_window_start(load_valid_reviews(spark, folder))
    )
    parsed_df = checkpointed(scoring.unwrap(load(spark, folder, "scoring_replies")))
    validated_df = scoring.validate_entries(
        scoring.entries(parsed_df), load(spark, folder, "products")
    )
    unscored_df = scoring.unscored(
        sent_df, validated_df, scoring.answered_windows(parsed_df)
    )
    return (
        Store(spark, output)[analysis.RETRY_QUEUE]
        .replace(unscored_df)
        .drop("weight", "reviewed_at")
    )


def model_inference(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    model: Model = offline.FLAKY_MODEL,
) -> DataFrame:
    """Send every review's text to a model as a prompt, with retries, and store the replies.

    The default model is a flaky stub that returns the prompt's length.
    """
    prompts_df = load(spark, folder, "reviews").select(
        "review_id", col("body").alias("prompt")
    )
    replies_df = fetch_and_store_replies(
        Store(spark, output)[LENGTH_REPLIES],
        compute_load_label(spark, folder, ["reviews"], model.identity),
        spread(prompts_df),
        ["review_id"],
        lambda pending_df: infer(pending_df, model, prompts.LENGTH_REPLY_SCHEMA),
        model.limits.calls_per_save,
    )
    reply_length = answer_field("length").try_cast("int")
    return replies_df.select(
        "review_id", "attempts", reply_length.alias("reply_length"), "error"
    )


def hosted_model_scoring(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    model: Model = offline.SCORING_MODEL,
) -> DataFrame:
    """Predict each review's score and product with a model (a keyword-based stub by default)."""
    reviews_df = load(spark, folder, "reviews")
    products_df = load(spark, folder, "products")
    load_label = compute_load_label(spark, folder, ["reviews"], model.identity)
    return score_reviews(
        Store(spark, output), reviews_df, products_df, model, load_label
    )


def score_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Score every review with the sentiment lexicon, as an offline alternative to the model."""
    lexicon_df = load(spark, folder, "sentiment_lexicon")
    return dictionary.score_with_lexicon(load(spark, folder, "reviews"), lexicon_df)


def attribute_product(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each review to a catalogue product by matching product names in its text."""
    products_df = load(spark, folder, "products")
    return dictionary.attribute_by_name(load(spark, folder, "reviews"), products_df)
