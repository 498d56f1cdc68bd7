"""Diagnostic views of the detector: warm-up baselines, trailing windows, cooldowns and incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    asc,
    col,
    count,
    max_by,
    min_by,
    size,
    try_divide,
    when,
)

from plaudit.functions.numbers import cents, points
from plaudit.operators.trends import first_n_per_product
from plaudit.plans.ordered import MovingAggregate, in_order, running_count
from plaudit.settings import DropRule


def compute_warmup_baselines(log: DataFrame, rule: DropRule = DropRule()) -> DataFrame:
    """Compute each product's initial baseline and whether it has enough reviews to be monitored."""
    weighted_scores = log.select(
        "product", "seq", points().alias("points"), cents().alias("cents")
    )
    warmup = first_n_per_product(weighted_scores, [asc("seq")], rule.baseline_size)
    baselines = warmup.groupBy("product").agg(
        count("*").cast("int").alias("baseline_reviews"),
        (F.sum("cents") / 100.0).alias("baseline_weight"),
        try_divide(F.sum("points"), F.sum("cents")).alias("baseline"),
    )
    phase = (
        when(col("reviews") < rule.baseline_size, "warming")
        .when(col("reviews") < rule.first_check, "filling")
        .otherwise("watched")
    )
    review_counts = log.groupBy("product").agg(count("*").alias("reviews"))
    return review_counts.join(baselines, "product").withColumn("phase", phase)


def compute_trailing_weighted_means(
    log: DataFrame, rule: DropRule = DropRule()
) -> DataFrame:
    """Compute the detector window's weighted mean at each review from the first check onwards."""
    weighted_scores = log.select(
        "seq",
        "product",
        "reviewed_at",
        points().alias("points"),
        cents().alias("cents"),
    )
    windows = in_order(
        weighted_scores,
        ["product"],
        ["seq"],
        review_no=running_count(),
        window_points=MovingAggregate(F.sum("points"), rule.window_size),
        window_cents=MovingAggregate(F.sum("cents"), rule.window_size),
    )
    mean = try_divide("window_points", "window_cents").alias("trailing_mean")
    full_windows = windows.filter(col("review_no") >= rule.first_check)
    return full_windows.select("seq", "product", "review_no", "reviewed_at", mean)


def summarise_cooldown_suppression(alerts: DataFrame) -> DataFrame:
    """Summarise each alert's cooldown: skipped reviews, suppressed alerts and the largest drop."""
    drops = col("cooldown_drops")
    return alerts.select(
        "product",
        "alert_seq",
        size(drops).alias("skipped"),
        size(F.filter(drops, lambda drop_pct: drop_pct >= col("threshold"))).alias(
            "suppressed"
        ),
        array_max(drops).alias("worst_drop"),
    )


def episodes(alerts: DataFrame, rule: DropRule = DropRule()) -> DataFrame:
    """Group consecutive alerts separated only by the cooldown into incidents.

    An incident ends at the first check with no alert; that review's timestamp is ``recovered_at``.
    """
    # Gaps-and-islands key: constant across back-to-back alerts, increases with each passed check.
    passed_checks = col("review_no") - col("alert_seq") * (rule.window_size + 1)
    incidents = alerts.groupBy("product", passed_checks.alias("passed_checks")).agg(
        count("*").alias("alerts"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        min_by("alerted_at", "seq").alias("started_at"),
        F.max("drop_percentage").alias("worst_drop"),
        max_by("rechecked_at", "seq").alias("recovered_at"),
    )
    incidents = incidents.drop("passed_checks")
    numbered = in_order(
        incidents, ["product"], ["first_seq"], episode_no=running_count()
    )
    return numbered.select("product", "episode_no", *incidents.columns[1:])
