"""Compute per-product summaries of the consumer's stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, isnull, lit, max_by, zeroifnull

from plaudit.jobs.alerting import ALERT_LOG
from plaudit.jobs.dashboards import Tables
from plaudit.jobs.history import RANKING_TOTALS
from plaudit.operators import ranking
from plaudit.sources.store import Store


def compute_product_stats(tables: Tables, *review_aggs: Column) -> DataFrame:
    """Return each product's row counts in the result tables, latest score and current alert.

    ``review_aggs`` are extra aggregations over its stored reviews, computed in the same pass.
    """
    row_count = count("*")
    latest_score = max_by("smart_weighted_score", "seq")
    table_stats = [
        tables.reviews.groupBy("product").agg(
            row_count.alias("stored_reviews"), *review_aggs
        ),
        tables.analysis.groupBy("product").agg(row_count.alias("analysed_reviews")),
        tables.history.groupBy("product").agg(
            row_count.alias("snapshots"), latest_score.alias("smart_weighted_score")
        ),
        tables.alerts.select(
            "product", "drop_percentage", "severity", "summary", "first_detected"
        ),
    ]
    joined = reduce(
        lambda left, right: left.join(right, "product", "full"), table_stats
    )
    return joined.fillna(0, ["stored_reviews", "analysed_reviews", "snapshots"])


def compute_backlog(tables: Tables) -> DataFrame:
    """Return each product's row counts, metrics and number of stored reviews with no analysis."""
    analysed = tables.analysis.select("review_id", lit(True).alias("analysed"))
    flagged_tables = tables._replace(
        reviews=tables.reviews.join(analysed, "review_id", "left")
    )
    return compute_product_stats(
        flagged_tables, count_if(isnull("analysed")).alias("waiting")
    ).select(
        *("product", "stored_reviews", "analysed_reviews", "snapshots"),
        zeroifnull("waiting").alias("unanalysed"),
        *("smart_weighted_score", "drop_percentage"),
    )


def compute_standings(store: Store) -> DataFrame:
    """Return each ranked product's metrics, alert count and rank by weighted score."""
    metrics = ranking.with_metrics(store[RANKING_TOTALS].read()).select(
        "product", *ranking.METRIC_COLUMNS
    )
    alert_counts = (
        store[ALERT_LOG].read().groupBy("product").agg(count("*").alias("alerts"))
    )
    joined = metrics.join(alert_counts, "product", "left").fillna(0, "alerts")
    return ranking.with_rank(joined, "smart_weighted_score")
