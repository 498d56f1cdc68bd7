"""Rolling averages and late-arrival metrics for each product's reviews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, lit, pmod, xxhash64

from plaudit.functions.times import millis_between, utc_date
from plaudit.plans.ordered import MovingAggregate, in_order, running_max

ROLLING_WINDOW_SIZE = 15
EVENT_TIME_ORDER = ("reviewed_at", "review_id")


def first_n_per_product(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Return each product's first ``n`` rows in the given order, numbered by ``place``.

    Spark applies small limits in each task before the shuffle, so a hot product does not send all
    its rows to one partition. Larger limits are first applied per product and hash bucket.
    """

    def limit_per_group(
        input_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return input_df.withColumn("place", row_number).filter(col("place") <= n)

    get_conf = df.sparkSession.conf.get
    if n > int(get_conf("spark.sql.optimizer.windowGroupLimitThreshold")):
        num_buckets = lit(int(get_conf("spark.sql.shuffle.partitions")))
        df = limit_per_group(df, "product", pmod(xxhash64(*df.columns), num_buckets))
    return limit_per_group(df, "product")


def last_n_per_product(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    return first_n_per_product(df, [desc(name) for name in order], n).drop("place")


def with_rolling_average(
    df: DataFrame,
    order: Sequence[str] = EVENT_TIME_ORDER,
    size: int = ROLLING_WINDOW_SIZE,
) -> DataFrame:
    """Add ``rolling_avg``, the unweighted mean of the product's last ``size`` scores.

    Partial window frames are averaged over the available rows.
    """
    return in_order(
        df,
        ["product"],
        order,
        rolling_avg=MovingAggregate(avg("sentiment_score"), size),
    )


def scores_between(
    analysis: DataFrame, start: Column, end: Column, size: int = ROLLING_WINDOW_SIZE
) -> DataFrame:
    """Return scores and rolling averages for event times from ``start`` to ``end``, inclusive.

    The averages look back before ``start``, but only the required lookback rows are sorted.
    """
    scores = analysis.select("review_id", "product", "reviewed_at", "sentiment_score")
    in_range = col("reviewed_at").between(start, end)
    lookback = last_n_per_product(
        scores.filter(col("reviewed_at") < start), EVENT_TIME_ORDER, size - 1
    )
    with_lookback = scores.filter(in_range).unionByName(lookback)
    return with_rolling_average(with_lookback, size=size).filter(in_range)


def with_max_reviewed_at(log: DataFrame) -> DataFrame:
    """Add ``newest``, the running maximum of ``reviewed_at`` per product in arrival order."""
    return in_order(log, ["product"], ["seq"], newest=running_max(col("reviewed_at")))


def count_late_reviews(log: DataFrame) -> DataFrame:
    """Count total and late reviews per product and UTC review date.

    Expects the output of ``with_max_reviewed_at``. A review is late if one with a later event time
    arrived before it. Results from multiple loads can be appended.
    """
    return log.groupBy("product", utc_date("reviewed_at").alias("review_date")).agg(
        count("*").alias("reviews"),
        F.sum("sentiment_score").alias("sum_score"),
        count_if(col("reviewed_at") < col("newest")).alias("late_reviews"),
        F.max(millis_between("reviewed_at", "newest")).alias("max_lateness_ms"),
    )


def daily_lateness(partial_counts: DataFrame) -> DataFrame:
    """Aggregate any number of ``count_late_reviews`` results into daily metrics per product."""
    return partial_counts.groupBy("product", "review_date").agg(
        F.sum("reviews").alias("reviews"),
        (F.sum("sum_score") / F.sum("reviews")).alias("mean_score"),
        F.sum("late_reviews").alias("late_reviews"),
        F.max("max_lateness_ms").alias("max_lateness_ms"),
    )
