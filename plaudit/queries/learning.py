"""Queries that train local models on the archive and run inference with the saved models.

Every row gets a prediction. Rows marked ``held_out`` are excluded from training, so they can be
used for unbiased evaluation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType

from plaudit import schemas
from plaudit.learning import attribution, sentiment, topics
from plaudit.operators import audits
from plaudit.plans.shapes import materialize_if_needed, spread
from plaudit.queries.inputs import load_analysis
from plaudit.schemas import INT, LONG, STRING
from plaudit.sources.archive import load
from plaudit.sources.store import Store
from plaudit.sources.tables import TableSpec, new_label

HELD_OUT_ONE_IN = 5

COMPLAINT_TOPICS = TableSpec(
    "complaint_topics",
    schemas.build_schema(topic=INT, reviews=LONG, telling_words=ArrayType(STRING)),
)


def learned_sentiment_label(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train a classifier on the submitted labels and predict each review's label from its text."""
    reviews = _with_holdout_flag(load(spark, folder, "reviews"), "sentiment")
    features = sentiment.materialise_features(reviews)
    model_path = _new_model_path(spark, output, "labeller")
    sentiment.train_labeller(_training_rows(features), model_path)
    return sentiment.predict_labels(features, model_path)


def learned_sentiment_score(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train a lightweight scorer on the hosted model's scores and score every analysed review."""
    reviews = _with_holdout_flag(load_analysis(spark, folder), "sentiment_score")
    features = sentiment.materialise_features(materialize_if_needed(reviews))
    model_path = _new_model_path(spark, output, "scorer")
    sentiment.train_scorer(_training_rows(features), model_path)
    return sentiment.predict_scores(features, model_path)


def learned_product_attribution(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train a text classifier and predict each review's product without using the catalogue."""
    reviews = _with_holdout_flag(spread(load(spark, folder, "reviews")), "product")
    model_path = _new_model_path(spark, output, "attributor")
    attribution.train_attributor(_training_rows(reviews), model_path)
    return attribution.predict_products(reviews, model_path)


def complaint_topics(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Cluster low-scoring reviews into topics and store each topic's size and distinctive terms."""
    complaints = audits.filter_negative_reviews(load_analysis(spark, folder))
    topic_result = topics.find_topics(complaints.select("review_id", "product", "body"))
    Store(spark, output)[COMPLAINT_TOPICS].replace(topic_result.descriptions)
    return topic_result.assignments


def _with_holdout_flag(reviews: DataFrame, target_col: str) -> DataFrame:
    is_held_out = col("review_id") % HELD_OUT_ONE_IN == 0
    return reviews.select(
        "review_id", is_held_out.alias("held_out"), target_col, "body"
    )


def _training_rows(reviews: DataFrame) -> DataFrame:
    return reviews.filter(~col("held_out"))


def _new_model_path(spark: SparkSession, output: str | None, kind: str) -> str:
    return f"{Store(spark, output).folder}/models/{kind}-{new_label()}"
