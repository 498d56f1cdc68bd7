"""Quantiles, distinct counts and frequent phrases of the scored reviews.

Approximate aggregates use mergeable sketches, so each task shuffles one small sketch per group
instead of its rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    size,
)

from plaudit.functions.text import phrase_at, words
from plaudit.functions.times import millis_between, utc_date
from plaudit.plans.shapes import with_columns_evaluated_once
from plaudit.plans.shared_storage import materialised

SCORE_QUANTILES = {"p10": 0.10, "p25": 0.25, "p50": 0.50, "p75": 0.75, "p90": 0.90}
DELAY_QUANTILES = {"p50_ms": 0.50, "p95_ms": 0.95, "p99_ms": 0.99}


def score_quantiles(analysis: DataFrame, relative_error: float = 0.002) -> DataFrame:
    """Estimate score quantiles per product, to distinguish polarised from neutral sentiment."""
    aggregated = analysis.groupBy("product").agg(
        count("*").alias("reviews"),
        _approx_quantiles(col("sentiment_score"), SCORE_QUANTILES, relative_error),
    )
    return aggregated.select("product", "reviews", *_quantile_columns(SCORE_QUANTILES))


def scoring_delays(log: DataFrame, relative_error: float = 0.0004) -> DataFrame:
    """Return approximate quantiles and the maximum of scoring latency (ms) per UTC scoring date."""
    delay_ms = millis_between("reviewed_at", "scored_at")
    aggregated = log.groupBy(utc_date("scored_at").alias("scored_date")).agg(
        count("*").alias("reviews"),
        _approx_quantiles(delay_ms, DELAY_QUANTILES, relative_error),
        F.max(delay_ms).alias("max_ms"),
    )
    return aggregated.select(
        "scored_date", "reviews", *_quantile_columns(DELAY_QUANTILES), "max_ms"
    )


def distinct_reviews(log: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate daily and cumulative distinct review counts per product and UTC scoring date.

    Cumulative counts merge the daily HyperLogLog sketches, so the log is scanned only once.
    """
    daily = log.groupBy("product", utc_date("scored_at").alias("scored_date")).agg(
        count("*").alias("scorings"),
        hll_sketch_agg("review_id", precision_bits).alias("sketch"),
    )
    cumulative = hll_union_agg("sketch").over(
        Window.partitionBy("product").orderBy("scored_date")
    )
    return daily.select(
        "product",
        "scored_date",
        "scorings",
        hll_sketch_estimate("sketch").alias("distinct_day"),
        hll_sketch_estimate(cumulative).alias("distinct_to_date"),
    )


def frequent_phrases(
    reviews: DataFrame, ngram_size: int = 3, min_share: float = 0.002
) -> DataFrame:
    """Return the word n-grams that account for at least ``min_share`` of all n-gram occurrences.

    Counts are exact. Map-side partial aggregation keeps very common phrases cheap to count.
    """
    tokenised = with_columns_evaluated_once(reviews.select("body"), words=words("body"))
    start_positions = tokenised.filter(size("words") >= ngram_size).select(
        "words", explode(sequence(lit(0), size("words") - ngram_size)).alias("start")
    )
    grouped = start_positions.groupBy(
        phrase_at("words", col("start"), ngram_size).alias("phrase")
    )
    counts = materialised(grouped.agg(count("*").alias("occurrences")))
    total = counts.agg(F.sum("occurrences")).scalar()
    return counts.filter(col("occurrences") / total >= min_share)


def _approx_quantiles(
    value: Column, quantiles: Mapping[str, float], relative_error: float
) -> Column:
    accuracy = round(1 / relative_error)
    return percentile_approx(value, list(quantiles.values()), accuracy).alias(
        "quantiles"
    )


def _quantile_columns(quantiles: Mapping[str, float]) -> list[Column]:
    return [col("quantiles")[index].alias(name) for index, name in enumerate(quantiles)]
