"""Dashboard reports derived from the four result tables.

``products`` filters a report to the given product codes; ``None`` includes all products.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    desc_nulls_last,
    inline,
    left,
    lit,
    row_number,
    struct,
    substring,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType, StringType, TimestampType

from plaudit import schemas
from plaudit.functions.numbers import band, cents, points, round1, round1_quotient
from plaudit.operators import trends
from plaudit.plans.shapes import broadcast_if_small, latest_per_key

ProductFilter = Collection[str] | str | None

# Lower bounds of the colour bands for product health, individual scores and alert counts.
HEALTH_BANDS = (35, 45, 70, 80)
SCORE_BANDS = (20, 40, 60, 80)
ALERT_COUNT_BANDS = (1, 2)

TOP_N = 15
FEED_PREVIEW_CHARS = 150


@dataclass(frozen=True)
class TopReviewsSpec:
    """Specification of a top-N review list.

    Ties are broken by ascending review ID. The full text is shown if ``preview_chars`` is ``None``.
    """

    name: str
    column: str
    descending: bool
    preview_chars: int | None = None

    def sort_key(self) -> Column:
        value = col(self.column).cast("double")
        return -value if self.descending else value

    def order(self) -> list[Column]:
        return [self.sort_key(), col("review_id")]


HIGHEST_SCORED = TopReviewsSpec("best", "sentiment_score", descending=True)
LOWEST_SCORED = TopReviewsSpec("worst", "sentiment_score", descending=False)
HIGHEST_WEIGHTED = TopReviewsSpec(
    "heaviest", "weight", descending=True, preview_chars=120
)
LOWEST_WEIGHTED = TopReviewsSpec(
    "lightest", "weight", descending=False, preview_chars=120
)
TOP_REVIEWS_SPECS = (HIGHEST_SCORED, LOWEST_SCORED, HIGHEST_WEIGHTED, LOWEST_WEIGHTED)


def only(df: DataFrame, products: ProductFilter) -> DataFrame:
    if products is None:
        return df
    codes = [products] if isinstance(products, str) else list(products)
    return df.filter(col("product").isin(codes))


def product_health(newest_snapshots: DataFrame) -> DataFrame:
    """Return each product's latest weighted score and health band, highest score first."""
    score = col("smart_weighted_score")
    return newest_snapshots.select(
        "seq", "product", score.alias("score"), band(score, HEALTH_BANDS).alias("band")
    ).orderBy(desc_nulls_last("score"), "seq")


def product_leaderboard(newest_snapshots: DataFrame) -> DataFrame:
    """Sort products by their latest weighted score, then round the metrics for display."""
    sort_keys = desc_nulls_last("smart_weighted_score"), "product", "total_reviews"
    return newest_snapshots.orderBy(*sort_keys).select(
        "product",
        col("total_reviews").alias("reviews"),
        round1("average_score").alias("avg_score"),
        round1("smart_weighted_score").alias("smart_weighted_score"),
        col("sum_score").alias("total_score"),
        round1("sum_weight").alias("total_weight"),
    )


def weighted_score_trend(
    history: DataFrame, products: ProductFilter = None
) -> DataFrame:
    """Return the running weighted score by event time. Late reviews show the score at arrival."""
    trend = only(history, products).select(
        "seq", "reviewed_at", "product", "smart_weighted_score"
    )
    return trend.orderBy("reviewed_at", "seq")


def total_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.agg(F.count("*").alias("total_reviews"))


def label_counts(reviews: Column | int = 1) -> list[Column]:
    """Return a sum of ``reviews`` per submitted sentiment label, aliased to the lowercase label."""
    return [
        F.sum(when(col("sentiment") == label, reviews).otherwise(0)).alias(
            label.lower()
        )
        for label in schemas.SENTIMENTS
    ]


def sentiment_ratio(reviews: DataFrame) -> DataFrame:
    """Return a single row with a count per submitted label, or nulls if the input is empty."""
    return reviews.agg(*label_counts())


def sentiment_share(reviews: DataFrame) -> DataFrame:
    """Return one row per label with its percentage of all labelled reviews."""
    counts = sentiment_ratio(reviews).toDF(*schemas.SENTIMENTS).fillna(0)
    with_total = counts.withColumn("labelled", sum(map(col, schemas.SENTIMENTS)))
    unpivoted = with_total.unpivot(
        "labelled", list(schemas.SENTIMENTS), "sentiment", "reviews"
    )
    pct = try_divide(col("reviews") * 100.0, "labelled")
    return unpivoted.select("sentiment", "reviews", pct.alias("pct"))


def sentiment_breakdown(
    reviews: DataFrame, products: ProductFilter = None
) -> DataFrame:
    """Count labels per submitted product, which may differ from the model-assigned product."""
    return (
        only(reviews, products)
        .groupBy("product")
        .agg(*label_counts())
        .orderBy("product")
    )


def current_alerts(events: DataFrame, order: str = "event_seq") -> DataFrame:
    """Return the latest alert event per product, with the timestamp of its first alert."""
    df = events.withColumn("first_detected", col("alerted_at"))
    latest = latest_per_key(df, ["product"], order, keep_first=["first_detected"])
    return latest.select(*schemas.PRODUCT_ALERTS.names)


def active_alerts(alerts: DataFrame) -> DataFrame:
    """Return the number of products that have ever had an alert, with that count's warning band."""
    count = F.count("*")
    return alerts.agg(
        count.alias("active_alerts"), band(count, ALERT_COUNT_BANDS).alias("band")
    )


def drop_annotations(alerts: DataFrame, products: ProductFilter = None) -> DataFrame:
    """Build a chart annotation per product from its first alert time and latest alert details."""
    drop_pct = round1("drop_percentage").cast("decimal(38,1)").cast("string")
    annotation = concat("product", lit(" -"), drop_pct, lit("% | "), "summary")
    return only(alerts, products).select(
        "product",
        "first_detected",
        annotation.alias("annotation"),
        col("severity").alias("tags"),
    )


def alert_log(alerts: DataFrame) -> DataFrame:
    """Return each product's current alert, most recent first."""
    rounded = _with_rounded_metrics(alerts.orderBy(desc("alerted_at"), "product"))
    return rounded.select(
        "product",
        "severity",
        "previous_avg",
        "current_avg",
        "drop_pct",
        "summary",
        "alerted_at",
    )


def alert_before_after(alerts: DataFrame) -> DataFrame:
    """Return the baseline and current average scores, largest percentage drop first."""
    return _sort_by_drop_desc(alerts).select("product", "previous_avg", "current_avg")


def drop_ranking(alerts: DataFrame) -> DataFrame:
    """Return products with alerts, sorted by their current percentage drop, largest first."""
    return _sort_by_drop_desc(alerts).select("product", "drop_pct")


def raw_scores(analysis: DataFrame, products: ProductFilter = None) -> DataFrame:
    """Return each review's score and timestamp, ordered by review ID."""
    columns = "review_id", "reviewed_at", "sentiment_score", "product"
    return only(analysis, products).select(*columns).orderBy("review_id")


def rolling_average(analysis: DataFrame, products: ProductFilter = None) -> DataFrame:
    """Return each product's rolling average score in event-time order."""
    columns = "review_id", "reviewed_at", "product", "sentiment_score"
    smoothed = trends.with_rolling_average(only(analysis, products).select(*columns))
    return smoothed.drop("sentiment_score").orderBy(*trends.EVENT_TIME_ORDER)


def weighted_vs_unweighted(
    analysis: DataFrame, products: ProductFilter = None
) -> DataFrame:
    """Return unweighted and credibility-weighted mean scores per product, each rounded once."""
    means = (
        only(analysis, products)
        .groupBy("product")
        .agg(
            round1_quotient(F.sum("sentiment_score"), F.count("*")).alias("unweighted"),
            round1_quotient(F.sum(points()), F.sum(cents())).alias("weighted"),
        )
    )
    return means.orderBy("product")


def score_bands(analysis: DataFrame, products: ProductFilter = None) -> DataFrame:
    """Return the distribution of each product's reviews across the five score bands."""
    score_band = band(col("sentiment_score"), SCORE_BANDS).alias("band")
    counts = only(analysis, products).groupBy("product", score_band)
    counts = counts.agg(F.count("*").alias("reviews"))
    product_total = F.sum("reviews").over(Window.partitionBy("product"))
    return counts.withColumn("share", col("reviews") / product_total)


def reputation_vs_score(
    reviews: DataFrame, analysis: DataFrame, products: ProductFilter = None
) -> DataFrame:
    """Return the reputation, score and model-assigned product of each stored, scored review."""
    reputations = reviews.select("review_id", "reviewer_reputation")
    return reputations.join(only(analysis, products), "review_id").select(
        "review_id",
        "reviewer_reputation",
        col("sentiment_score").alias("score"),
        "product",
    )


def review_feed(analysis: DataFrame, products: ProductFilter = None) -> DataFrame:
    """Return all analysed reviews with a text preview, ordered by descending review ID."""
    return _select_report_columns(only(analysis, products), FEED_PREVIEW_CHARS).orderBy(
        desc("review_id")
    )


def review_feed_from_log(log: DataFrame, products: ProductFilter = None) -> DataFrame:
    """Compute ``review_feed`` from the deduplicated log, truncating text before the shuffle."""
    previews = log.withColumn("body", substring("body", 1, FEED_PREVIEW_CHARS))
    return review_feed(latest_per_key(previews, ["review_id"], "seq"), products)


def top_reviews(
    analysis: DataFrame,
    kind: TopReviewsSpec,
    products: ProductFilter = None,
    length: int = TOP_N,
) -> DataFrame:
    """Return the top reviews for one of the ``TOP_REVIEWS_SPECS``, across the selected products."""
    candidates = _select_report_columns(only(analysis, products), kind.preview_chars)
    return candidates.orderBy(*kind.order()).limit(length)


def top_reviews_from_log(
    log: DataFrame,
    kind: TopReviewsSpec,
    products: ProductFilter = None,
    length: int = TOP_N,
) -> DataFrame:
    """Compute ``top_reviews`` from the deduplicated log without shuffling review text.

    The top rows are ranked on numeric columns only, then read in full with a filter that is pushed
    down to the scan.
    """
    latest = only(latest_per_key(log, ["review_id"], "seq"), products)
    top_seqs = [
        seq for (seq,) in latest.orderBy(*kind.order()).select("seq").take(length)
    ]
    return top_reviews(log.filter(col("seq").isin(top_seqs)), kind, length=length)


def top_reviews_per_product(log: DataFrame, length: int = TOP_N) -> DataFrame:
    """Build every ``TOP_REVIEWS_SPECS`` list per product, joining text only for the top rows."""
    spec_structs = [
        struct(
            lit(spec.name).alias("list_name"),
            spec.sort_key().alias("sort_key"),
            lit(spec.preview_chars).cast("int").alias("preview_chars"),
        )
        for spec in TOP_REVIEWS_SPECS
    ]
    latest = latest_per_key(log, ["review_id"], "seq")
    candidates = latest.select(
        "seq", "review_id", "product", inline(array(*spec_structs))
    )
    rank_window = Window.partitionBy("product", "list_name").orderBy(
        "sort_key", "review_id"
    )
    ranked = candidates.withColumn("place", row_number().over(rank_window))
    top_rows = ranked.filter(col("place") <= length).drop(
        "review_id", "product", "sort_key"
    )
    return log.join(broadcast_if_small(top_rows), "seq").select(
        "product",
        "list_name",
        "place",
        "review_id",
        "sentiment_score",
        F.round("weight", 2).alias("weight"),
        coalesce(left("body", "preview_chars"), "body").alias("review"),
    )


def in_common_layout(name: str, report: DataFrame) -> DataFrame:
    """Convert a report to the common schema.

    The output has ``report``, ``product``, ``row_id`` and ``row_time``, with the remaining numeric
    and string columns in the ``figures`` and ``texts`` arrays.
    """

    def columns_of_type(data_type: type) -> list[str]:
        return [
            field.name
            for field in report.schema
            if isinstance(field.dataType, data_type)
        ]

    def coalesce_existing(names: list[str], sql_type: str) -> Column:
        return coalesce(
            *(c for c in names if c in report.columns), lit(None).cast(sql_type)
        )

    id_cols = ["review_id", "seq"]
    metric_cols = (
        col(c).cast("double") for c in columns_of_type(NumericType) if c not in id_cols
    )
    text_cols = (c for c in columns_of_type(StringType) if c != "product")
    return report.select(
        lit(name).alias("report"),
        coalesce_existing(["product"], "string").alias("product"),
        coalesce_existing(id_cols, "bigint").alias("row_id"),
        coalesce_existing(columns_of_type(TimestampType), "timestamp").alias(
            "row_time"
        ),
        array(*metric_cols).cast("array<double>").alias("figures"),
        array(*text_cols).cast("array<string>").alias("texts"),
    )


def _select_report_columns(analysis: DataFrame, preview_chars: int | None) -> DataFrame:
    text = col("body") if preview_chars is None else substring("body", 1, preview_chars)
    return analysis.select(
        "review_id",
        "product",
        "sentiment_score",
        F.round("weight", 2).alias("weight"),
        text.alias("review"),
        "reviewed_at",
    )


def _with_rounded_metrics(alerts: DataFrame) -> DataFrame:
    return alerts.withColumns(
        {
            "previous_avg": round1("previous_average"),
            "current_avg": round1("current_average"),
            "drop_pct": round1("drop_percentage"),
        }
    )


def _sort_by_drop_desc(alerts: DataFrame) -> DataFrame:
    return _with_rounded_metrics(alerts.orderBy(desc("drop_percentage"), "product"))
