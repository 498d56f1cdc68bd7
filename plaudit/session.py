"""SparkSession factory with defaults tuned for these jobs. Any other session also works."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the downstream aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike legacy INT96, this encoding has statistics that enable data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A micro-batch runs more plans than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("plaudit").config(
        map={**DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
