"""Shared helpers that load and prepare query inputs from an archive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plaudit.jobs.dashboards import Tables
from plaudit.operators import messages, ranking, reports
from plaudit.plans.shapes import run_concurrently
from plaudit.plans.shared_storage import materialised
from plaudit.sources.archive import compute_load_label, load, load_scored_log
from plaudit.sources.store import RESULT_TABLES, REVIEWS, Store


def decoded_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.decode(
        load(spark, folder, "review_messages"), load(spark, folder, "products")
    )


def load_valid_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return messages.filter_valid(decoded_messages(spark, folder))


def load_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.current_analysis(load_scored_log(spark, folder))


def load_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.current_alerts(load(spark, folder, "alert_events"))


def load_result_tables(spark: SparkSession, folder: str) -> Tables:
    """Load the four result tables from the archive, materialising each derived table once."""
    log = load_scored_log(spark, folder)
    materialise_tasks = [
        lambda: materialised(ranking.current_analysis(log)),
        lambda: materialised(ranking.ranking_history(log)),
        lambda: materialised(load_alerts(spark, folder)),
    ]
    return Tables(
        load(spark, folder, "reviews"), *run_concurrently(spark, materialise_tasks)
    )


def build_review_store(spark: SparkSession, folder: str, output: str | None) -> Store:
    """Upsert the archived reviews into a store's review table and return the store."""
    store = Store(spark, output)
    store[REVIEWS].upsert(
        load(spark, folder, "reviews"), compute_load_label(spark, folder, ["reviews"])
    )
    return store


def build_result_store(spark: SparkSession, folder: str) -> Store:
    """Create a store and populate its four result tables from the archive."""
    store = Store(spark)
    log = load_scored_log(spark, folder)
    reviews = load(spark, folder, "reviews")
    alerts = load_alerts(spark, folder)
    tables = Tables(
        reviews, ranking.current_analysis(log), ranking.ranking_history(log), alerts
    )
    write_tasks = [
        partial(store[spec].replace, df) for spec, df in zip(RESULT_TABLES, tables)
    ]
    run_concurrently(spark, write_tasks)
    return store
