"""Build a store's dashboard reports on demand, or publish them all together."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from plaudit import schemas
from plaudit.folders import Folder
from plaudit.operators import ranking, reports
from plaudit.plans.shapes import run_concurrently
from plaudit.plans.shared_storage import materialised
from plaudit.schemas import LONG, STRING
from plaudit.sources.database import Database
from plaudit.sources.store import (
    PRODUCT_ALERTS,
    PRODUCT_RANKING,
    RESULT_TABLES,
    REVIEWS,
    REVIEW_ANALYSIS,
    Store,
)
from plaudit.sources.tables import TableSpec, new_label

PUBLISHED_REPORTS = TableSpec(
    "published_reports",
    schemas.build_schema(report=STRING, row_count=LONG, location=STRING),
)


class ReportSpec(NamedTuple):
    """A report's builder function, its input tables, and whether it accepts a product filter."""

    build: Callable[..., DataFrame]
    reads: Sequence[TableSpec]
    filtered: bool = False

    def of(
        self, tables: Iterable[DataFrame], products: reports.ProductFilter
    ) -> DataFrame:
        return (
            self.build(*tables, products=products)
            if self.filtered
            else self.build(*tables)
        )


def _make_latest_snapshot_report(build: Callable[[DataFrame], DataFrame]) -> ReportSpec:
    return ReportSpec(
        lambda history: build(ranking.latest_snapshots(history)), [PRODUCT_RANKING]
    )


def _make_top_reviews_report(kind: reports.TopReviewsSpec) -> ReportSpec:
    return ReportSpec(partial(reports.top_reviews, kind=kind), [REVIEW_ANALYSIS], True)


# The overview and alert pages always cover every product.
REPORTS = {
    "product_health": _make_latest_snapshot_report(reports.product_health),
    "product_leaderboard": _make_latest_snapshot_report(reports.product_leaderboard),
    "active_alerts": ReportSpec(reports.active_alerts, [PRODUCT_ALERTS]),
    "total_reviews": ReportSpec(reports.total_reviews, [REVIEWS]),
    "sentiment_ratio": ReportSpec(reports.sentiment_ratio, [REVIEWS]),
    "drop_annotations": ReportSpec(reports.drop_annotations, [PRODUCT_ALERTS], True),
    "raw_scores": ReportSpec(reports.raw_scores, [REVIEW_ANALYSIS], True),
    "weighted_score_trend": ReportSpec(
        reports.weighted_score_trend, [PRODUCT_RANKING], True
    ),
    "rolling_average": ReportSpec(reports.rolling_average, [REVIEW_ANALYSIS], True),
    "weighted_vs_unweighted": ReportSpec(
        reports.weighted_vs_unweighted, [REVIEW_ANALYSIS], True
    ),
    "alert_log": ReportSpec(reports.alert_log, [PRODUCT_ALERTS]),
    "alert_before_after": ReportSpec(reports.alert_before_after, [PRODUCT_ALERTS]),
    "drop_ranking": ReportSpec(reports.drop_ranking, [PRODUCT_ALERTS]),
    "reputation_vs_score": ReportSpec(
        reports.reputation_vs_score, [REVIEWS, REVIEW_ANALYSIS], True
    ),
    "highest_weight_reviews": _make_top_reviews_report(reports.HIGHEST_WEIGHTED),
    "lowest_weight_reviews": _make_top_reviews_report(reports.LOWEST_WEIGHTED),
    "review_feed": ReportSpec(reports.review_feed, [REVIEW_ANALYSIS], True),
    "best_reviews": _make_top_reviews_report(reports.HIGHEST_SCORED),
    "worst_reviews": _make_top_reviews_report(reports.LOWEST_SCORED),
    "sentiment_breakdown": ReportSpec(reports.sentiment_breakdown, [REVIEWS], True),
}


class Tables(NamedTuple):
    """A snapshot of the four result tables."""

    reviews: DataFrame
    analysis: DataFrame
    history: DataFrame
    alerts: DataFrame

    @classmethod
    def of(cls, store: Store) -> Tables:
        """Read the store's tables as of its last complete load; later loads are not visible."""
        return cls(*store.results())

    @classmethod
    def in_database(cls, database: Database) -> Tables:
        """Read and materialise each database table once, so that all reports see the same rows."""
        return cls(*(materialised(database.read(spec)) for spec in RESULT_TABLES))


def report(
    store: Store, name: str, products: reports.ProductFilter = None
) -> DataFrame:
    """Build one of the ``REPORTS``, reading only its input tables as of their last flush.

    This is read-only, so it is safe while the consumer runs. A report without a product filter
    covers all products. Raises an error if the name is unknown or an input table is missing.
    """
    if name not in REPORTS:
        raise LookupError(
            f"no report is named {name!r}; there are {', '.join(REPORTS)}"
        )
    spec = REPORTS[name]
    return spec.of(store.require(spec.reads).results(spec.reads), products)


def refresh(
    store: Store, tables: Tables, products: reports.ProductFilter = None
) -> DataFrame:
    """Write every report, then publish them all atomically.

    Returns each ``report`` with the ``row_count`` of its written output. If any report fails, the
    previous refresh stays published.
    """
    spark = store.spark
    folder = Folder(store.spark, store.folder)
    version = new_label()
    tables_by_name = {spec.name: table for spec, table in zip(RESULT_TABLES, tables)}

    def write_report(name: str) -> tuple[str, int, str]:
        report_df = REPORTS[name].of(
            (tables_by_name[spec.name] for spec in REPORTS[name].reads), products
        )
        location = f"reports/{version}/{name}"
        folder.write(location, report_df.write.format("parquet"))
        written_df = spark.read.schema(report_df.schema).parquet(folder.child(location))
        return name, written_df.count(), location

    entries = run_concurrently(spark, [partial(write_report, name) for name in REPORTS])
    manifest = schemas.create_literal_df(spark, PUBLISHED_REPORTS.schema, entries)
    return store[PUBLISHED_REPORTS].replace(manifest.coalesce(1)).drop("location")


def read_report(store: Store, name: str) -> DataFrame:
    """Read a report from the latest complete refresh, preserving its written row order."""
    entry = store[PUBLISHED_REPORTS].read().filter(col("report") == name).first()
    if entry is None:
        raise LookupError(f"no report named {name!r} has been published")
    report_df = store.spark.read.parquet(f"{store.folder}/{entry.location}")
    return report_df.orderBy("_metadata.file_name", "_metadata.row_index")
