"""Dashboard reports, computed directly from the archived logs or served from a store."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_micros, unix_micros

from plaudit.jobs import dashboards, overview
from plaudit.operators import ranking, reports, trends
from plaudit.operators.reports import ProductFilter
from plaudit.plans.shapes import run_concurrently
from plaudit.queries.inputs import (
    load_alerts,
    load_analysis,
    load_result_tables,
    build_result_store,
)
from plaudit.queries.rankings import latest_ranking
from plaudit.sources.archive import load, load_scored_log
from plaudit.sources.database import Database
from plaudit.sources.store import Store


def dashboard_refresh(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    products: ProductFilter = None,
) -> DataFrame:
    """Publish all twenty dashboard reports from a consistent snapshot and return row counts."""
    return dashboards.refresh(
        Store(spark, output), load_result_tables(spark, folder), products
    )


def stored_report(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Query a store for each of the twenty reports and union the results under a common schema.

    If no ``store`` path is given, a new store is first populated from the archive.
    """
    result_store = Store(spark, store) if store else build_result_store(spark, folder)
    report_tasks = [
        partial(dashboards.report, result_store, name) for name in dashboards.REPORTS
    ]
    report_dfs = map(
        reports.in_common_layout,
        dashboards.REPORTS,
        run_concurrently(spark, report_tasks),
    )
    return reduce(DataFrame.union, report_dfs)


def scan_tables(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Summarise the four stored tables per product: row counts, latest score and current alert.

    Tables are read from ``database`` if given, otherwise from the ``store`` path. If neither is
    given, a new store is first populated from the archive.
    """
    if database is not None:
        return overview.compute_product_stats(dashboards.Tables.in_database(database))
    result_store = (
        Store(spark, store).require() if store else build_result_store(spark, folder)
    )
    return overview.compute_product_stats(dashboards.Tables.of(result_store))


def product_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's latest weighted score and health band, highest score first."""
    return reports.product_health(latest_ranking(spark, folder))


def product_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank products by latest weighted score, with review count, unweighted mean and totals."""
    return reports.product_leaderboard(latest_ranking(spark, folder))


def total_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored reviews."""
    return reports.total_reviews(load(spark, folder, "reviews"))


def sentiment_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored reviews by submitted label."""
    return reports.sentiment_ratio(load(spark, folder, "reviews"))


def sentiment_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each submitted label's percentage of all labelled reviews."""
    return reports.sentiment_share(load(spark, folder, "reviews"))


def sentiment_breakdown(
    spark: SparkSession, folder: str, products: ProductFilter = None
) -> DataFrame:
    """Count reviews by submitted product and label."""
    return reports.sentiment_breakdown(load(spark, folder, "reviews"), products)


def active_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of products with an alert and the corresponding warning level."""
    return reports.active_alerts(load_alerts(spark, folder))


def drop_annotations(
    spark: SparkSession, folder: str, products: ProductFilter = None
) -> DataFrame:
    """Return a chart annotation per alerted product, at first detection, with the latest metrics."""
    return reports.drop_annotations(load_alerts(spark, folder), products)


def alert_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's current alert with its metrics and summary, newest first."""
    return reports.alert_log(load_alerts(spark, folder))


def alert_before_after(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the baseline and current score of each alerted product, largest drop first."""
    return reports.alert_before_after(load_alerts(spark, folder))


def drop_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank alerted products by the size of their current drop."""
    return reports.drop_ranking(load_alerts(spark, folder))


def raw_scores(
    spark: SparkSession, folder: str, products: ProductFilter = None
) -> DataFrame:
    """Return each review's current score and timestamp."""
    return reports.raw_scores(load_analysis(spark, folder), products)


def weighted_score_trend(
    spark: SparkSession, folder: str, products: ProductFilter = None
) -> DataFrame:
    """Return each product's running weighted score over review time."""
    log = reports.only(load_scored_log(spark, folder), products)
    return reports.weighted_score_trend(ranking.ranking_history(log))


def rolling_average(
    spark: SparkSession, folder: str, products: ProductFilter = None
) -> DataFrame:
    """Compute each product's unweighted rolling average score over a fifteen-review window."""
    return reports.rolling_average(load_analysis(spark, folder), products)


def recent_scores(
    spark: SparkSession,
    folder: str,
    products: ProductFilter = None,
    span: timedelta = timedelta(hours=1),
    end: datetime | None = None,
) -> DataFrame:
    """Return scores and rolling averages for the ``span`` ending at ``end``.

    ``end`` defaults to the latest ``scored_at`` timestamp.
    """
    if end is None:
        max_scored_at = load(spark, folder, "scored_reviews").agg(
            F.max(unix_micros("scored_at"))
        )
        end_ts = timestamp_micros(lit(max_scored_at.first()[0]).cast("long"))
    else:
        end_ts = lit(end)
    start_ts = timestamp_micros(unix_micros(end_ts) - span // timedelta(microseconds=1))
    return trends.scores_between(
        reports.only(load_analysis(spark, folder), products), start_ts, end_ts
    )


def weighted_vs_unweighted(
    spark: SparkSession, folder: str, products: ProductFilter = None
) -> DataFrame:
    """Compare each product's unweighted and credibility-weighted mean scores."""
    return reports.weighted_vs_unweighted(load_analysis(spark, folder), products)


def score_bands(
    spark: SparkSession, folder: str, products: ProductFilter = None
) -> DataFrame:
    """Return the distribution of each product's reviews across the five score bands."""
    return reports.score_bands(load_analysis(spark, folder), products)


def reputation_vs_score(
    spark: SparkSession, folder: str, products: ProductFilter = None
) -> DataFrame:
    """Return each review's score with its reviewer's reputation."""
    reviews = load(spark, folder, "reviews")
    return reports.reputation_vs_score(reviews, load_analysis(spark, folder), products)


def highest_weight_reviews(
    spark: SparkSession, folder: str, products: ProductFilter = None
) -> DataFrame:
    """Return the fifteen reviews with the highest credibility weight."""
    return reports.top_reviews_from_log(
        load_scored_log(spark, folder), reports.HIGHEST_WEIGHTED, products
    )


def lowest_weight_reviews(
    spark: SparkSession, folder: str, products: ProductFilter = None
) -> DataFrame:
    """Return the fifteen reviews with the lowest credibility weight."""
    return reports.top_reviews_from_log(
        load_scored_log(spark, folder), reports.LOWEST_WEIGHTED, products
    )


def best_reviews(
    spark: SparkSession, folder: str, products: ProductFilter = None
) -> DataFrame:
    """Return the fifteen highest-scoring reviews with their full text."""
    return reports.top_reviews_from_log(
        load_scored_log(spark, folder), reports.HIGHEST_SCORED, products
    )


def worst_reviews(
    spark: SparkSession, folder: str, products: ProductFilter = None
) -> DataFrame:
    """Return the fifteen lowest-scoring reviews with their full text."""
    return reports.top_reviews_from_log(
        load_scored_log(spark, folder), reports.LOWEST_SCORED, products
    )


def review_feed(
    spark: SparkSession, folder: str, products: ProductFilter = None
) -> DataFrame:
    """Return all analysed reviews with a text preview, ordered by id descending."""
    return reports.review_feed_from_log(load_scored_log(spark, folder), products)


def top_reviews_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four top-fifteen review lists for each product filter value."""
    return reports.top_reviews_per_product(load_scored_log(spark, folder))
