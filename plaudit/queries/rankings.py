"""Product rankings and their history."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by

from plaudit.functions.times import utc_date
from plaudit.jobs import ingest, maintenance
from plaudit.jobs.history import extend_ranking_through
from plaudit.jobs.schedule import compute_range_bounds
from plaudit.operators import ranking
from plaudit.plans.shapes import run_concurrently
from plaudit.queries.inputs import load_analysis
from plaudit.sources.archive import load, load_scored_log
from plaudit.sources.store import PRODUCT_RANKING, REVIEW_ANALYSIS, Store


def running_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's running count, sums, mean and weighted mean at every scored review."""
    return ranking.ranking_history(load_scored_log(spark, folder))


def restated_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the ranking history in event-time order, counting each review once."""
    return ranking.restated_history(load_analysis(spark, folder))


def latest_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's ranking snapshots with the latest review time, including ties."""
    return ranking.latest_snapshots_from_log(load_scored_log(spark, folder))


def daily_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the leaderboard at the end of each day, with each product's previous rank."""
    return ranking.daily_leaderboard(load_scored_log(spark, folder))


def append_ranking(
    spark: SparkSession, folder: str, output: str | None = None, runs: int = 3
) -> DataFrame:
    """Append to the stored ranking history incrementally and return each day's last snapshot."""
    store = Store(spark, output)
    log = load_scored_log(spark, folder)
    for last_seq in compute_range_bounds(
        load(spark, folder, "scored_reviews"), "seq", runs
    ):
        extend_ranking_through(store, log, last_seq)
    history = store[PRODUCT_RANKING].read()
    return history.groupBy("product", utc_date("reviewed_at").alias("review_date")).agg(
        count("*").alias("snapshots"),
        max_by("total_reviews", "seq").alias("total_reviews"),
        max_by("smart_weighted_score", "seq").alias("smart_weighted_score"),
    )


def compact_store(
    spark: SparkSession, folder: str, output: str | None = None, loads: int = 4
) -> DataFrame:
    """Batch-load and compact the analysis and ranking tables, then count rows per product and day.

    The store is compacted before the last load and again after it.
    """
    store = Store(spark, output)
    log = load_scored_log(spark, folder)
    upper_bounds = compute_range_bounds(log, "seq", loads)
    for load_number, last_seq in enumerate(upper_bounds, 1):
        jobs = (ingest.store_scorings_through, extend_ranking_through)
        run_concurrently(spark, [partial(job, store, log, last_seq) for job in jobs])
        if load_number >= len(upper_bounds) - 1:
            maintenance.compact(store)

    review_date = utc_date("reviewed_at").alias("review_date")
    analysis_stats = (
        store[REVIEW_ANALYSIS]
        .read()
        .groupBy("product", review_date)
        .agg(
            count("*").alias("analysed_reviews"),
            F.sum("sentiment_score").alias("sum_score"),
        )
    )
    ranking_stats = (
        store[PRODUCT_RANKING]
        .read()
        .groupBy("product", review_date)
        .agg(
            count("*").alias("snapshots"), F.max("total_reviews").alias("total_reviews")
        )
    )
    return analysis_stats.join(
        ranking_stats, ["product", "review_date"], "full"
    ).fillna(0)
