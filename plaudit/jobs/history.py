"""Compute per-review histories incrementally from a small saved state, without rereading reviews.

State is kept in a table because Spark's keyed streaming state would send all of a product's rows
in a load to one task. This lets a load of any size use the skew-safe batch operators.
Loads must arrive in ``seq`` order, and each saves state only for the products it contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, lit, struct
from pyspark.sql.types import ArrayType

from plaudit import schemas
from plaudit.jobs.schedule import iter_pending_loads
from plaudit.operators import ranking, trends
from plaudit.plans.shapes import materialize_if_needed
from plaudit.schemas import DATE, DOUBLE, INT, LONG, STRING, TIMESTAMP
from plaudit.sources.store import PRODUCT_RANKING, Store
from plaudit.sources.tables import TableSpec

RANKING_TOTALS = TableSpec(
    "ranking_totals",
    schemas.build_schema(product=STRING, **dict.fromkeys(ranking.TOTAL_COLUMNS, LONG)),
    key="product",
)
ROLLING_AVERAGES = TableSpec(
    "rolling_averages",
    schemas.build_schema(
        seq=LONG, product=STRING, reviewed_at=TIMESTAMP, rolling_avg=DOUBLE
    ),
)
LATEST_SCORES = TableSpec(
    "latest_scores",
    schemas.build_schema(
        product=STRING,
        scores=ArrayType(schemas.build_schema(seq=LONG, sentiment_score=INT)),
    ),
    key="product",
)
LATENESS_TALLIES = TableSpec(
    "lateness_tallies",
    schemas.build_schema(
        product=STRING,
        review_date=DATE,
        reviews=LONG,
        sum_score=LONG,
        late_reviews=LONG,
        max_lateness_ms=LONG,
    ),
)
LATEST_REVIEWS = TableSpec(
    "newest_reviews",
    schemas.build_schema(product=STRING, reviewed_at=TIMESTAMP),
    key="product",
)
TREND_TABLES = (ROLLING_AVERAGES, LATEST_SCORES, LATENESS_TALLIES, LATEST_REVIEWS)

_SCORE_COLUMNS = ("seq", "product", "sentiment_score", "reviewed_at")
_IS_NEW = "_is_new"


def extend_ranking(store: Store, log: DataFrame, label: str) -> None:
    """Append one ranking snapshot per scored review, then upsert each product's totals."""
    contributions = _union_saved_state(
        store[RANKING_TOTALS].read(before=label), ranking.select_contributions(log)
    )
    store[PRODUCT_RANKING].append(
        _filter_new_rows(ranking.snapshots(contributions)), label
    )
    totals = contributions.groupBy("product").agg(
        *(F.sum(name).alias(name) for name in ranking.TOTAL_COLUMNS)
    )
    store[RANKING_TOTALS].upsert(totals, label)


def extend_ranking_through(store: Store, whole_log: DataFrame, last_seq: int) -> None:
    """Rank unprocessed rows up to ``last_seq`` as a scheduled incremental run."""
    for log, label in iter_pending_loads(
        whole_log, last_seq, store[PRODUCT_RANKING], store[RANKING_TOTALS]
    ):
        extend_ranking(store, log, label)


def extend_rolling_averages(
    store: Store, log: DataFrame, label: str, size: int = trends.ROLLING_WINDOW_SIZE
) -> None:
    """Append rolling averages in arrival order, then upsert each product's latest scores."""
    saved_state = (
        store[LATEST_SCORES].read(before=label).select("product", inline("scores"))
    )
    scores = _union_saved_state(saved_state, log.select(*_SCORE_COLUMNS))
    store[ROLLING_AVERAGES].append(
        _filter_new_rows(trends.with_rolling_average(scores, ["seq"], size)), label
    )
    score_list = collect_list(struct("seq", "sentiment_score")).alias("scores")
    latest_scores = (
        trends.last_n_per_product(scores, ["seq"], size - 1)
        .groupBy("product")
        .agg(score_list)
    )
    store[LATEST_SCORES].upsert(latest_scores, label)


def extend_lateness(store: Store, log: DataFrame, label: str) -> None:
    """Append the load's late-arrival metrics, then upsert each product's latest review time."""
    scores = _union_saved_state(
        store[LATEST_REVIEWS].read(before=label), log.select(*_SCORE_COLUMNS)
    )
    store[LATENESS_TALLIES].append(
        trends.count_late_reviews(
            _filter_new_rows(trends.with_max_reviewed_at(scores))
        ),
        label,
    )
    latest_review_times = scores.groupBy("product").agg(
        F.max("reviewed_at").alias("reviewed_at")
    )
    store[LATEST_REVIEWS].upsert(latest_review_times, label)


def _union_saved_state(saved_state: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Union new rows with their products' saved state, which avoids joining it onto every row.

    Saved rows sort first, because their ``seq`` is either lower or null.
    """
    flagged = new_rows.withColumn(_IS_NEW, lit(True))
    matching_state = saved_state.join(
        new_rows.select("product").distinct(), "product", "left_semi"
    )
    return materialize_if_needed(
        flagged.unionByName(matching_state, allowMissingColumns=True)
    )


def _filter_new_rows(df: DataFrame) -> DataFrame:
    return df.filter(col(_IS_NEW))
