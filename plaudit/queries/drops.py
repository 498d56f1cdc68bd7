"""Sentiment drop queries over the stored log: alerts, explanations, summaries and tuning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plaudit.drops import explain, summaries, tuning
from plaudit.drops.detector import ALERT_COLUMNS, END_OF_TIME, Detection, severity
from plaudit.models import offline, prompts
from plaudit.models.inference import Model
from plaudit.settings import DropRule
from plaudit.sources.archive import load, load_scored_log


def drop_alerts(
    spark: SparkSession, folder: str, rule: DropRule = DropRule()
) -> DataFrame:
    """Replay the drop detector and return every alert it raises."""
    return (
        Detection(load_scored_log(spark, folder), rule).alerts().select(*ALERT_COLUMNS)
    )


def idle_recheck(
    spark: SparkSession, folder: str, rule: DropRule = DropRule()
) -> DataFrame:
    """Replay the detector with idle checks during each product's periods of inactivity."""
    detection = Detection(load_scored_log(spark, folder), rule, now_micros=END_OF_TIME)
    return detection.alerts().select(*ALERT_COLUMNS, "raised_by")


def adaptive_baseline(
    spark: SparkSession, folder: str, rule: DropRule = DropRule()
) -> DataFrame:
    """Return the detector's decision and baseline at every review."""
    return Detection(load_scored_log(spark, folder), rule).decisions()


def warmup_baseline(
    spark: SparkSession, folder: str, rule: DropRule = DropRule()
) -> DataFrame:
    """Return each product's initial baseline and whether it has enough reviews to be monitored."""
    return explain.compute_warmup_baselines(load_scored_log(spark, folder), rule)


def trailing_weighted_mean(
    spark: SparkSession, folder: str, rule: DropRule = DropRule()
) -> DataFrame:
    """Compute each product's weighted mean score over the detector's trailing window."""
    return explain.compute_trailing_weighted_means(load_scored_log(spark, folder), rule)


def alert_cooldown(
    spark: SparkSession, folder: str, rule: DropRule = DropRule()
) -> DataFrame:
    """Summarise the skipped reviews and the largest drop during each alert's cooldown."""
    return explain.summarise_cooldown_suppression(
        Detection(load_scored_log(spark, folder), rule).alerts()
    )


def drop_episodes(
    spark: SparkSession, folder: str, rule: DropRule = DropRule()
) -> DataFrame:
    """Group consecutive alerts into episodes and report when each product recovered."""
    return explain.episodes(
        Detection(load_scored_log(spark, folder), rule).alerts(), rule
    )


def alert_severity(
    spark: SparkSession, folder: str, rule: DropRule = DropRule()
) -> DataFrame:
    """Return each alert's recorded severity and its severity under the rule's thresholds."""
    events = load(spark, folder, "alert_events").select(
        "event_seq",
        "product",
        "drop_percentage",
        col("severity").alias("recorded_severity"),
    )
    return events.distinct().withColumn(
        "severity", severity(col("drop_percentage"), rule)
    )


def threshold_sweep(
    spark: SparkSession, folder: str, rule: DropRule = DropRule()
) -> DataFrame:
    """Count the alerts the detector would raise at thresholds from 10 to 50, by severity."""
    return tuning.sweep_thresholds(load_scored_log(spark, folder), rule=rule)


def threshold_calibration(
    spark: SparkSession, folder: str, rule: DropRule = DropRule()
) -> DataFrame:
    """Calibrate each product's threshold to allow about one alert per 200 reviews."""
    return tuning.calibrate_thresholds(load_scored_log(spark, folder), rule=rule)


def summary_requests(
    spark: SparkSession, folder: str, template: str = prompts.SUMMARY_PROMPT
) -> DataFrame:
    """Build each alert's summary request: its review texts, previous summary and prompt."""
    summariser = summaries.RecordedSummaries(
        load(spark, folder, "summary_replies"), template
    )
    requests = summariser(_alerts_with_bodies(spark, folder))
    return requests.select(
        "product", "alert_seq", "bodies", "previous_summary", "prompt"
    )


def complaint_summary(
    spark: SparkSession, folder: str, model: Model = offline.SUMMARY_MODEL
) -> DataFrame:
    """Summarise the complaints behind each alert, using a keyword-based model by default."""
    summarised_alerts = summaries.ModelSummaries(model)(
        _alerts_with_bodies(spark, folder)
    )
    return summarised_alerts.select(
        *summaries.ALERT_KEY,
        "severity",
        "alerted_at",
        "previous_summary",
        "summary",
        "summarised",
    )


def alert_complaint_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each alert's most frequent complaint terms without calling a model."""
    log = load_scored_log(spark, folder)
    lexicon = load(spark, folder, "sentiment_lexicon")
    return summaries.extract_complaint_terms(Detection(log).alerts(), log, lexicon)


def _alerts_with_bodies(spark: SparkSession, folder: str) -> DataFrame:
    log = load_scored_log(spark, folder)
    return summaries.with_bodies(Detection(log).alerts(), log)
