"""Incrementally detect drops in the scored log and maintain the alert tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    get,
    lit,
    max_by,
    posexplode,
    timestamp_micros,
)
from pyspark.sql.types import ArrayType

from plaudit import schemas
from plaudit.drops.detector import INITIAL_STATE_SCHEMA, START_OF_TIME, Detection
from plaudit.drops.summaries import Summariser, with_bodies
from plaudit.operators import reports
from plaudit.plans.shapes import run_concurrently
from plaudit.plans.shared_storage import checkpointed, materialised
from plaudit.schemas import BOOLEAN, DOUBLE, LONG, STRING, TIMESTAMP
from plaudit.settings import DropRule
from plaudit.sources.store import PRODUCT_ALERTS, Store
from plaudit.sources.tables import TableSpec

ALERT_LOG = TableSpec(
    "alert_events",
    schemas.build_schema(
        product=STRING,
        alert_seq=LONG,
        seq=LONG,
        previous_average=DOUBLE,
        current_average=DOUBLE,
        drop_percentage=DOUBLE,
        severity=STRING,
        alerted_at=TIMESTAMP,
        raised_by=STRING,
        prompt=STRING,
        summary=STRING,
        summarised=BOOLEAN,
        optional={"prompt"},
    ),
)
# Per-product state for the next summary: the review texts in its window and the previous summary.
_SUMMARY_STATE_SCHEMA = schemas.build_schema(
    bodies=ArrayType(STRING), last_summary=STRING
).toNullable()
DETECTOR_STATES = TableSpec(
    "detector_states",
    schemas.concat_schemas(INITIAL_STATE_SCHEMA, _SUMMARY_STATE_SCHEMA),
    key="product",
)


def watch_for_drops(
    store: Store,
    log: DataFrame,
    label: str,
    rule: DropRule = DropRule(),
    summariser: Summariser | None = None,
    now_micros: int | None = None,
) -> None:
    """Resume each product's detector on the load's rows, which must follow earlier rows in ``seq``.

    If ``now_micros`` is given, each review resets its product's idle timer, and timers that expired
    since the last load trigger their checks first. Only products with new reviews or expired timers
    are scanned and saved. The log is read several times, a few columns at a time, so it should come
    directly from storage.
    """
    if now_micros is not None:
        log = log.withColumn("scored_at", timestamp_micros(lit(now_micros)))
    _resume_detectors(store, log, label, rule, summariser, now_micros)


def watch_with_recorded_silences(
    store: Store, log: DataFrame, label: str, rule: DropRule = DropRule()
) -> None:
    """Like ``watch_for_drops``, with idle checks triggered by gaps in the log's ``scored_at``.

    A gap is detected only at the product's next review, so load boundaries do not affect results.
    Once the log is complete, ``check_quiet_products`` runs the checks after the last reviews.
    """
    _resume_detectors(
        store, log, label, rule, summariser=None, now_micros=START_OF_TIME
    )


def check_quiet_products(
    store: Store,
    label: str,
    now_micros: int,
    rule: DropRule = DropRule(),
    summariser: Summariser | None = None,
) -> bool:
    """Run any due idle checks as an empty load, and return whether there were any."""
    has_due_checks = has_timed_out_product(store, label, rule, now_micros)
    if has_due_checks:
        empty_log = schemas.empty(store.spark, schemas.SCORED_REVIEWS)
        _resume_detectors(store, empty_log, label, rule, summariser, now_micros)
    return has_due_checks


def has_timed_out_product(
    store: Store, label: str, rule: DropRule, now_micros: int
) -> bool:
    """Return whether an empty load would trigger any idle check."""
    states = store[DETECTOR_STATES].read(before=label)
    return not states.filter(_is_timed_out(rule, now_micros)).isEmpty()


def with_empty_summaries(alerts: DataFrame) -> DataFrame:
    defaults = {"prompt": lit(None), "summary": lit(""), "summarised": lit(False)}
    return alerts.withColumns(defaults)


def store_alerts(
    store: Store, events: DataFrame, label: str, order: str = "event_seq"
) -> None:
    """Upsert each product's latest alert in the load; ``first_detected`` is set only once."""
    store[PRODUCT_ALERTS].upsert(reports.current_alerts(events, order), label)


def _resume_detectors(
    store: Store,
    log: DataFrame,
    label: str,
    rule: DropRule,
    summariser: Summariser | None,
    now_micros: int | None,
) -> None:
    saved_states = _get_states_to_update(
        store[DETECTOR_STATES].read(before=label), log, rule, now_micros
    )
    progress = checkpointed(
        Detection(log, rule, openings=saved_states, now_micros=now_micros).progress()
    )
    if summariser is None:
        events, states = _append_alerts(store, progress, label)
    else:
        progress = with_bodies(
            progress,
            _explode_saved_bodies(saved_states).unionByName(log.select("seq", "body")),
        )
        events, states = _append_summarised_alerts(
            store, progress, label, summariser, saved_states
        )
    run_concurrently(
        store.spark,
        [
            lambda: store_alerts(store, events, label, order="alert_seq"),
            lambda: store[DETECTOR_STATES].upsert(states, label),
        ],
    )


def _is_timed_out(rule: DropRule, now_micros: int | None) -> Column:
    """Return whether the idle timer has expired; it applies only during an active cooldown."""
    elapsed_micros = (
        lit(now_micros).cast("long") - element_at("window", -1)["arrived_micros"]
    )
    return (elapsed_micros >= rule.idle_micros) & (col("state.cooldown") > 0)


def _get_states_to_update(
    states: DataFrame, log: DataFrame, rule: DropRule, now_micros: int | None
) -> DataFrame:
    active_products = log.select("product").distinct().withColumn("heard", lit(True))
    needs_update = col("heard") | _is_timed_out(rule, now_micros)
    return materialised(
        states.join(active_products, "product", "left")
        .filter(needs_update)
        .drop("heard")
    )


def _explode_saved_bodies(saved_states: DataFrame) -> DataFrame:
    window_reviews = saved_states.select(
        "bodies", posexplode("window.seq").alias("index", "seq")
    )
    return window_reviews.select("seq", get("bodies", col("index")).alias("body"))


def _split_alerts_and_states(progress: DataFrame) -> tuple[DataFrame, DataFrame]:
    return progress.filter(col("alert_seq") > 0), progress.filter(col("alert_seq") == 0)


def _append_alerts(
    store: Store, progress: DataFrame, label: str
) -> tuple[DataFrame, DataFrame]:
    """Append alerts to the alert log, and return the stored alerts and the states to save."""
    alerts, states = _split_alerts_and_states(progress)
    events = store[ALERT_LOG].append(with_empty_summaries(alerts), label)
    return events, states.withColumns(
        dict.fromkeys(_SUMMARY_STATE_SCHEMA.names, lit(None))
    )


def _append_summarised_alerts(
    store: Store,
    progress: DataFrame,
    label: str,
    summariser: Summariser,
    saved_states: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Like ``_append_alerts``, with summaries. A retried load reuses the summaries already stored."""
    alerts, states = _split_alerts_and_states(progress)
    prior_summaries = saved_states.select("product", "last_summary")
    if label in store[ALERT_LOG].labels():
        events = store[ALERT_LOG].read_load(label)
    else:
        events = store[ALERT_LOG].append(summariser(alerts, prior_summaries), label)

    summarised_by_product = events.filter("summarised").groupBy("product")
    latest_summaries = summarised_by_product.agg(
        max_by("summary", "alert_seq").alias("summary")
    )
    states = states.join(prior_summaries, "product", "left").join(
        latest_summaries, "product", "left"
    )
    return events, states.withColumn(
        "last_summary", coalesce("summary", "last_summary")
    )
