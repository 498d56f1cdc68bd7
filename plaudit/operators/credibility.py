"""Evaluation of the credibility weights and comparison with alternative weightings.

A reviewer *class* is a combination of ``verified_purchase`` and ``reviewer_reputation``. Every job
here pre-aggregates the review scores by product and class, and works on those aggregates.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    inline,
    lit,
    struct,
    try_divide,
    var_pop,
    when,
)

from plaudit.functions.numbers import to_hundredths, round2
from plaudit.operators.ranking import with_rank
from plaudit.operators.scoring import credibility_weight
from plaudit.plans.shared_storage import checkpointed
from plaudit.settings import Credibility

CLASS_COLUMNS = ("verified_purchase", "reviewer_reputation")

SCENARIOS = {
    "configured": Credibility(),
    "plain": Credibility(
        verified_factor=1.0, unverified_factor=1.0, reputation_step=0.0
    ),
    "verified_only": Credibility(reputation_step=0.0),
    "reputation_only": Credibility(verified_factor=1.0, unverified_factor=1.0),
}


def compare_weighting_scenarios(
    reviews: DataFrame,
    analysis: DataFrame,
    scenarios: Mapping[str, Credibility] = SCENARIOS,
) -> DataFrame:
    """Compute each product's score and rank per scenario, and its rank gain over the first one."""
    scenario_weights = [
        struct(
            lit(name).alias("scenario"),
            to_hundredths(credibility_weight(config)).alias("cents"),
        )
        for name, config in scenarios.items()
    ]
    group_weight = col("cents") * col("reviews")
    score = round2(
        try_divide(F.sum(group_weight * col("sentiment_score")), F.sum(group_weight))
    )
    scores = (
        _score_counts(reviews, analysis)
        .select("*", inline(array(*scenario_weights)))
        .groupBy("scenario", "product")
        .agg(F.sum("reviews").alias("reviews"), score.alias("score"))
    )
    baseline_rank = F.max(when(col("scenario") == next(iter(scenarios)), col("place")))
    rank_gain = baseline_rank.over(Window.partitionBy("product")) - col("place")
    return with_rank(scores, "score", within=["scenario"]).withColumn(
        "places_gained", rank_gain
    )


def credibility_profile(reviews: DataFrame, analysis: DataFrame) -> DataFrame:
    """Compute each class's mean absolute deviation from the unweighted mean score per product.

    The product mean includes scored reviews that are missing from ``reviews``.
    """
    count = col("reviews")
    score = col("sentiment_score")
    product_window = Window.partitionBy("product")
    consensus = F.sum(count * score).over(product_window) / F.sum(count).over(
        product_window
    )
    return (
        _score_counts(reviews, analysis, how="left")
        .withColumn("consensus", consensus)
        .dropna(subset=CLASS_COLUMNS)
        .groupBy(*CLASS_COLUMNS)
        .agg(
            F.sum(count).alias("reviews"),
            (F.sum(count * score) / F.sum(count)).alias("mean_score"),
            (F.sum(count * F.abs(score - col("consensus"))) / F.sum(count)).alias(
                "mean_gap"
            ),
        )
    )


def fit_consensus_weights(
    reviews: DataFrame, analysis: DataFrame, iterations: int = 10
) -> DataFrame:
    """Learn a weight per class from how closely the class tracks product consensus.

    Starting from equal weights, each iteration takes the weighted mean score of every product as
    its consensus and then sets a class's weight to ``1 / (1 + mean squared error)``. The result is
    scaled to a mean of 1 over all reviews; a common scale cancels in the consensus, so scaling once
    at the end is enough. The windows hold one row per product and class.
    """
    count = col("reviews")
    mean = col("mean")
    weight = col("weight")
    stats = (
        _join_reviewer_class(reviews, analysis)
        .groupBy("product", *CLASS_COLUMNS)
        .agg(
            F.count("*").alias("reviews"),
            avg("sentiment_score").alias("mean"),
            var_pop("sentiment_score").alias("variance"),
            lit(1.0).alias("weight"),
        )
    )
    product_window = Window.partitionBy("product")
    class_window = Window.partitionBy(*CLASS_COLUMNS)
    group_weight = weight * count
    consensus = F.sum(group_weight * mean).over(product_window) / F.sum(
        group_weight
    ).over(product_window)
    squared_error = count * (col("variance") + (mean - col("consensus")) ** 2)
    mse = F.sum(squared_error).over(class_window) / F.sum(count).over(class_window)
    for _ in range(iterations):
        stats = stats.withColumn("consensus", consensus).withColumn(
            "weight", 1 / (1 + mse)
        )

    class_weights = checkpointed(
        stats.groupBy(*CLASS_COLUMNS).agg(
            F.sum(count).alias("reviews"), F.max(weight).alias("weight")
        )
    )
    mean_weight = class_weights.agg(F.sum(weight * count) / F.sum(count)).scalar()
    return class_weights.select(
        *CLASS_COLUMNS, "reviews", (weight / mean_weight).alias("learned_weight")
    )


def _join_reviewer_class(
    reviews: DataFrame, analysis: DataFrame, how: str = "inner"
) -> DataFrame:
    return analysis.join(reviews.select("review_id", *CLASS_COLUMNS), "review_id", how)


def _score_counts(
    reviews: DataFrame, analysis: DataFrame, how: str = "inner"
) -> DataFrame:
    grouped = _join_reviewer_class(reviews, analysis, how).groupBy(
        "product", *CLASS_COLUMNS, "sentiment_score"
    )
    return grouped.agg(F.count("*").alias("reviews"))
