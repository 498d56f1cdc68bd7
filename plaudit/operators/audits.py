"""Audits of the scoring model and of the ranking derived from its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    isnull,
    max_by,
    min_by,
    sha2,
    struct,
    try_divide,
    unhex,
    when,
)

from plaudit.functions.numbers import cents, points, round2

NEUTRAL_FROM, POSITIVE_FROM = 40, 60


def filter_negative_reviews(analysis: DataFrame) -> DataFrame:
    """Return the reviews that the model scored as negative."""
    return analysis.filter(col("sentiment_score") < NEUTRAL_FROM)


def label_score_agreement(reviews: DataFrame, analysis: DataFrame) -> DataFrame:
    """Build a confusion matrix of submitted labels, unseen by the model, against score classes."""
    score = col("sentiment_score")
    score_class = (
        when(score >= POSITIVE_FROM, "POSITIVE")
        .when(score >= NEUTRAL_FROM, "NEUTRAL")
        .otherwise("NEGATIVE")
    )
    confusion_matrix = (
        reviews.select("review_id", "sentiment")
        .join(analysis, "review_id")
        .groupBy("sentiment", score_class.alias("score_class"))
        .agg(F.count("*").alias("reviews"), avg(score).alias("mean_score"))
    )
    share = col("reviews") / F.sum("reviews").over(Window.partitionBy("sentiment"))
    return confusion_matrix.select(
        "sentiment", "score_class", "reviews", share.alias("share"), "mean_score"
    )


def attribution_audit(reviews: DataFrame, analysis: DataFrame) -> DataFrame:
    """Count unscored, correctly attributed and misattributed reviews per submitted product."""
    predictions = analysis.select("review_id", col("product").alias("named"))
    pair_counts = (
        reviews.join(predictions, "review_id", "left")
        .groupBy("product", "named")
        .count()
    )
    count = col("count")
    is_mismatch = col("named") != col("product")
    top_mismatch = F.min(when(is_mismatch, struct((-count).alias("rarity"), "named")))
    return pair_counts.groupBy("product").agg(
        F.sum(count).alias("reviews"),
        F.sum(when(isnull("named"), count).otherwise(0)).alias("unscored"),
        F.sum(when(~is_mismatch, count).otherwise(0)).alias("agreed"),
        F.sum(when(is_mismatch, count).otherwise(0)).alias("misattributed"),
        top_mismatch["named"].alias("confused_with"),
    )


def ranking_reconciliation(log: DataFrame) -> DataFrame:
    """Reconcile the ranking, which counts every scoring event, with the analysis table.

    A log row is *current*, *moved* if the review's latest scoring is for another product, or
    otherwise *superseded*. Each window partition has one row per product ever assigned to a review.
    """
    review_product_stats = log.groupBy("review_id", "product").agg(
        F.count("*").alias("rows"),
        F.sum(points()).alias("points"),
        F.sum(cents()).alias("cents"),
        F.max("seq").alias("last_seq"),
        max_by(points(), "seq").alias("last_points"),
        max_by(cents(), "seq").alias("last_cents"),
    )
    is_latest = col("last_seq") == F.max("last_seq").over(
        Window.partitionBy("review_id")
    )
    row_count = col("rows")
    is_current = col("stayed")
    current_sums = (
        F.sum(when(is_current, col(name))) for name in ("last_points", "last_cents")
    )
    per_product = review_product_stats.withColumn("stayed", is_latest).groupBy(
        "product"
    )
    return per_product.agg(
        F.sum(row_count).alias("logged_reviews"),
        count_if(is_current).alias("current_reviews"),
        F.sum(when(is_current, 0).otherwise(row_count)).alias("moved"),
        F.sum(when(is_current, row_count - 1).otherwise(0)).alias("superseded"),
        round2(try_divide(F.sum("points"), F.sum("cents"))).alias("logged_score"),
        round2(try_divide(*current_sums)).alias("current_score"),
    )


def rescoring_drift(log: DataFrame) -> DataFrame:
    """Find reviews whose score or product changed when the same text was rescored.

    Texts are compared by SHA-256 digest to avoid shuffling them.
    """
    score = col("sentiment_score")
    hashed_log = log.withColumn("digest", unhex(sha2("body", 256)))
    scoring_stats = hashed_log.groupBy("review_id", "digest").agg(
        F.min("seq").alias("first_seq"),
        F.count("*").alias("scorings"),
        min_by(score, "seq").alias("first_score"),
        max_by(score, "seq").alias("last_score"),
        (F.max(score).cast("long") - F.min(score)).alias("spread"),
        count_distinct("product").alias("products"),
    )
    return scoring_stats.filter((col("spread") > 0) | (col("products") > 1)).drop(
        "digest"
    )
