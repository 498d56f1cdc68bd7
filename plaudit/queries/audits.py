"""Audits of model output, credibility weights and score distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plaudit.operators import audits, credibility, distributions
from plaudit.queries.inputs import load_analysis
from plaudit.sources.archive import load, load_scored_log


def label_score_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure agreement between model scores and submitted labels, which the model never sees."""
    return audits.label_score_agreement(*_load_reviews_and_analysis(spark, folder))


def attribution_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count unscored and misattributed reviews per product, with the most common wrong product."""
    return audits.attribution_audit(*_load_reviews_and_analysis(spark, folder))


def ranking_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the leaderboard, which counts duplicate reviews, with the analysis table."""
    return audits.ranking_reconciliation(load_scored_log(spark, folder))


def rescoring_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find reviews for which the model returned different results for the same text."""
    return audits.rescoring_drift(load_scored_log(spark, folder))


def weighting_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Compare product scores and ranks under alternative credibility settings."""
    return credibility.compare_weighting_scenarios(
        *_load_reviews_and_analysis(spark, folder)
    )


def credibility_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Measure deviation from product consensus by reviewer reputation and verified purchase."""
    return credibility.credibility_profile(*_load_reviews_and_analysis(spark, folder))


def consensus_credibility(spark: SparkSession, folder: str) -> DataFrame:
    """Fit credibility weights from agreement with consensus, to validate the configured weights."""
    return credibility.fit_consensus_weights(*_load_reviews_and_analysis(spark, folder))


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate score quantiles per product."""
    return distributions.score_quantiles(load_analysis(spark, folder))


def approx_scoring_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate typical and worst-case latency from review creation to scoring, per day."""
    return distributions.scoring_delays(load_scored_log(spark, folder))


def approx_distinct_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and cumulative distinct review counts for each product's ranking."""
    return distributions.distinct_reviews(load_scored_log(spark, folder))


def frequent_complaint_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent word trigrams in low-scoring reviews."""
    return distributions.frequent_phrases(
        audits.filter_negative_reviews(load_analysis(spark, folder))
    )


def _load_reviews_and_analysis(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, folder, "reviews"), load_analysis(spark, folder)
