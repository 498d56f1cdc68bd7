"""Product rankings from the scored log.

The *log* holds every scoring event in arrival order (``seq``) and contains no nulls. A review
scored twice counts twice in the ranking, but the *analysis* table keeps only its latest record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
    unix_micros,
)

from plaudit import schemas
from plaudit.functions.numbers import cents, points, round2
from plaudit.functions.times import utc_date
from plaudit.plans.ordered import in_order, running_sum
from plaudit.plans.shapes import broadcast_if_small, latest_per_key
from plaudit.plans.shared_storage import checkpointed

TOTAL_COLUMNS = ("total_reviews", "sum_score", "sum_cents", "sum_points")
METRIC_COLUMNS = (
    "total_reviews",
    "sum_score",
    "sum_weight",
    "average_score",
    "smart_weighted_score",
)


def current_analysis(log: DataFrame) -> DataFrame:
    """Return the latest scoring record for each review."""
    return latest_per_key(log, ["review_id"], "seq")


def contribution_columns() -> dict[str, Column]:
    """Return expressions for a review's exact contribution to its product's ``TOTAL_COLUMNS``."""
    values = (lit(1), col("sentiment_score"), cents(), points())
    return {name: value.cast("long") for name, value in zip(TOTAL_COLUMNS, values)}


def sum_contributions() -> list[Column]:
    """Return aggregate expressions for the ``TOTAL_COLUMNS`` of a group of scored reviews."""
    return [F.sum(value).alias(name) for name, value in contribution_columns().items()]


def with_metrics(totals: DataFrame) -> DataFrame:
    """Add the rounded ``METRIC_COLUMNS``. The weighted score is null if the weights sum to 0."""
    return totals.withColumns(
        {
            "sum_weight": col("sum_cents") / 100.0,
            "average_score": round2(try_divide("sum_score", "total_reviews")),
            "smart_weighted_score": round2(try_divide("sum_points", "sum_cents")),
        }
    )


def select_contributions(log: DataFrame) -> DataFrame:
    """Select each log row's contribution to its product's ``TOTAL_COLUMNS``."""
    return log.withColumns(contribution_columns()).select(
        "seq", "product", "reviewed_at", *TOTAL_COLUMNS
    )


def snapshots(contributions: DataFrame, order: Sequence[str] = ("seq",)) -> DataFrame:
    """Compute each product's running ``TOTAL_COLUMNS`` and ``METRIC_COLUMNS`` after every row."""
    running_totals = {name: running_sum(col(name)) for name in TOTAL_COLUMNS}
    return with_metrics(in_order(contributions, ["product"], order, **running_totals))


def ranking_history(log: DataFrame) -> DataFrame:
    """Return one snapshot of product metrics per log row."""
    return snapshots(select_contributions(log)).select(*schemas.PRODUCT_RANKING.names)


def restated_history(analysis: DataFrame) -> DataFrame:
    """Recompute the history as if each review had arrived exactly once, in event-time order."""
    order = ["reviewed_at", "review_id"]
    contributions = analysis.withColumns(contribution_columns()).select(
        "product", *order, *TOTAL_COLUMNS
    )
    history = snapshots(contributions, order)
    return history.select("review_id", "product", *METRIC_COLUMNS, "reviewed_at")


def latest_snapshots(history: DataFrame) -> DataFrame:
    """Return the stored snapshots with the latest ``reviewed_at`` per product, including ties."""
    latest_times = history.groupBy("product").agg(
        F.max("reviewed_at").alias("reviewed_at")
    )
    latest = history.join(
        broadcast_if_small(latest_times), ["product", "reviewed_at"], "left_semi"
    )
    return latest.select(*history.columns)


def latest_snapshots_from_log(log: DataFrame) -> DataFrame:
    """Compute ``latest_snapshots(ranking_history(log))`` without building the full history.

    Rows up to a product's first output snapshot are aggregated map-side, which avoids sorting or
    shuffling the history. Only rows between the first and last tie for the latest ``reviewed_at``
    remain unaggregated.
    """
    micros = unix_micros("reviewed_at")
    tie_bounds = log.groupBy("product").agg(
        F.max("reviewed_at").alias("newest"),
        (-F.max(struct(micros, (-col("seq")).alias("seq")))["seq"]).alias("first_tie"),
        F.max(struct(micros, "seq"))["seq"].alias("last_tie"),
    )
    contributions = (
        log.join(broadcast_if_small(tie_bounds), "product")
        .filter(col("seq") <= col("last_tie"))
        .groupBy("product", "newest", greatest("seq", "first_tie").alias("seq"))
        .agg(F.max("reviewed_at").alias("reviewed_at"), *sum_contributions())
    )
    latest = snapshots(contributions).filter(col("reviewed_at") == col("newest"))
    return latest.select(*schemas.PRODUCT_RANKING.names)


def with_rank(df: DataFrame, score_col: str, within: Sequence[str] = ()) -> DataFrame:
    """Add ``place``, the rank by descending score (with gaps after ties; null for a null score).

    The window runs over distinct scores rather than rows. Averages from 1 to 100 rounded to two
    decimals have fewer than 10,000 distinct values, regardless of the number of products.
    """
    df = checkpointed(df)
    score_window = Window.partitionBy(*within).orderBy(desc(score_col))
    counts = df.filter(isnotnull(score_col)).groupBy(*within, score_col).count()
    rank = F.sum("count").over(score_window) - col("count") + 1
    ranks = counts.select(*within, score_col, rank.alias("place"))
    return df.join(ranks, [*within, score_col], "left").select(*df.columns, "place")


def daily_leaderboard(log: DataFrame) -> DataFrame:
    """Build the end-of-day leaderboard for each UTC date with scoring activity.

    A product's metrics are forward-filled on days without a review. The log is first aggregated to
    one row per product and day, so no per-product window has more rows than there are days.
    """
    daily = log.groupBy("product", utc_date("scored_at").alias("board_date"))
    daily = checkpointed(daily.agg(*sum_contributions()))
    days = daily.select("board_date").distinct()
    days = days.withColumn("day", row_number().over(Window.orderBy("board_date")))
    day_count = days.count()

    day_window = Window.partitionBy("product").orderBy("day")
    cumulative = daily.join(days, "board_date").select(
        "product",
        F.sum("total_reviews").over(day_window).alias("reviews"),
        round2(
            try_divide(
                F.sum("sum_points").over(day_window),
                F.sum("sum_cents").over(day_window),
            )
        ).alias("score"),
        sequence("day", lead("day", 1, day_count + 1).over(day_window) - 1).alias(
            "days"
        ),
    )
    filled = cumulative.select(
        "product", "reviews", "score", explode("days").alias("day")
    )
    ranked = with_rank(filled, "score", within=["day"])
    with_previous_rank = ranked.withColumn(
        "previous_place", lag("place").over(day_window)
    )
    return with_previous_rank.join(days, "day").select(
        "board_date", "product", "reviews", "score", "place", "previous_place"
    )
