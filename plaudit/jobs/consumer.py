"""End-to-end consumer pipeline, from raw messages to the four result tables.

    messages -> decode -+-> reviews
                        +-> score, weight -> scored log -+-> review_analysis
                                                         +-> product_ranking
                                                         +-> detect, summarise -> product_alerts

The three downstream tables each track their own offset in the scored log, so they can be flushed
together after every load or on independent schedules.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, timestamp_micros

from plaudit.drops.summaries import Summariser
from plaudit.jobs import alerting, analysis, history, ingest
from plaudit.jobs.schedule import iter_unprocessed_loads
from plaudit.models.inference import Model
from plaudit.operators import messages, scoring
from plaudit.plans.shapes import run_concurrently
from plaudit.plans.shared_storage import materialised
from plaudit.settings import Batching, Credibility, DropRule
from plaudit.sources.store import (
    PRODUCT_ALERTS,
    PRODUCT_RANKING,
    REVIEWS,
    REVIEW_ANALYSIS,
    Store,
)
from plaudit.sources.tables import IDLE_LABEL, TableSpec, new_label

# Tables written by each flush. The result table must come first.
_RANKING_TABLES = (PRODUCT_RANKING, history.RANKING_TOTALS)
_ALERT_TABLES = (PRODUCT_ALERTS, alerting.ALERT_LOG, alerting.DETECTOR_STATES)

CONSUMER_TABLES = (
    REVIEWS,
    ingest.REJECTED_MESSAGES,
    REVIEW_ANALYSIS,
    *analysis.SCORING_TABLES,
    *_RANKING_TABLES,
    *_ALERT_TABLES,
)


@dataclass(frozen=True)
class Consumer:
    """Consumer configuration and per-load processing steps.

    Scores come from either ``model`` or recorded replies passed with each load. A recorded reply
    must not arrive in an earlier load than any message in its window.
    """

    store: Store
    catalogue: DataFrame
    model: Model | None = None
    summariser: Summariser | None = None
    batching: Batching = Batching()
    credibility: Credibility = Credibility()
    rule: DropRule = DropRule()

    def process(
        self,
        raw_df: DataFrame,
        label: str,
        replies_df: DataFrame | None = None,
        now_micros: int | None = None,
    ) -> None:
        """Update all four tables from one load. ``now_micros``, if given, drives idle checks."""
        with self.store.loading(label):
            decoded_df = self.receive(raw_df, label)
            store_messages = partial(
                ingest.store_messages, self.store, decoded_df, label
            )
            run_concurrently(
                self.store.spark,
                [partial(self.score, decoded_df, label, replies_df), store_messages],
            )
            self.flush(now_micros)

    def backfill(
        self,
        raw_df: DataFrame,
        replies_df: DataFrame | None = None,
        label: str | None = None,
    ) -> None:
        """Rebuild the tables from a full archive in one load. Streaming can resume from them.

        A store containing other loads is reset first. If ``label`` already exists in the store,
        only the unfinished steps of that run are executed.
        """
        label = label or new_label()
        has_loads = any(self.store[spec].labels() for spec in CONSUMER_TABLES)
        is_rerun = label in self.store[analysis.DECODED_MESSAGES].labels()
        self.store.set_up(reset=has_loads and not is_rerun)
        self.process(raw_df, label, replies_df)

    def retry(self, label: str, replies_df: DataFrame | None = None) -> DataFrame:
        """Score the retry queue as a separate load and return the newly scored reviews.

        Reviews edited since they were queued are skipped, so stale text cannot overwrite the
        analysis of the current version. Each submitted review uses its first valid response.
        Recorded replies in ``replies_df`` reference the windows their reviews first arrived in.
        """
        if (self.model is None) == (replies_df is None):
            raise ValueError(
                "scoring the retry queue needs a model or recorded replies, not both"
            )
        queue_df = analysis.retry_queue(self.store, before=label)
        join_keys = ["review_id", "body", "reviewed_at"]
        retry_df = queue_df.join(self.store[REVIEWS].read(), join_keys, "left_semi")
        retry_df = materialised(retry_df.select(*analysis.SENT_REVIEW_SCHEMA.names))
        with self.store.loading(label):
            self._score(retry_df, retry_df, label, replies_df, is_retry=True)
            self.flush()
        return self.store[analysis.SCORED_LOG].read_load(label)

    def receive(self, raw_df: DataFrame, label: str) -> DataFrame:
        """Decode messages, add windows and weights, and persist them once for downstream steps."""
        windowed_df = messages.with_window_start(
            ingest.decode_for_storage(raw_df, self.catalogue), self.batching
        )
        weighted_df = windowed_df.withColumn(
            "weight", scoring.credibility_weight(self.credibility)
        )
        return self.store[analysis.DECODED_MESSAGES].append(weighted_df, label)

    def score(
        self, decoded_df: DataFrame, label: str, replies_df: DataFrame | None = None
    ) -> None:
        """Score the reviews returned by ``receive`` and append them to the scored log."""
        if (self.model is None) == (replies_df is None):
            raise ValueError("give the consumer either a model or recorded replies")
        sent_df = analysis.select_sent_reviews(decoded_df)
        previous_df = analysis.select_sent_reviews(
            self.store[analysis.DECODED_MESSAGES].read(before=label)
        )
        self._score(sent_df, previous_df, label, replies_df)

    def flush(self, now_micros: int | None = None) -> None:
        """Bring analysis, ranking and alerts up to date with the scored log."""
        alerts_job = partial(self.flush_alerts, now_micros)
        run_concurrently(
            self.store.spark, [alerts_job, self.flush_ranking, self.flush_analysis]
        )

    def flush_analysis(self) -> None:
        self._follow(
            partial(self.store[REVIEW_ANALYSIS].upsert, order="seq"), REVIEW_ANALYSIS
        )

    def flush_ranking(self) -> None:
        self._follow(partial(history.extend_ranking, self.store), *_RANKING_TABLES)

    def flush_alerts(self, now_micros: int | None = None) -> None:
        """Update alerts from the scored log.

        If ``now_micros`` is given, due idle checks run first, then new reviews reset the timers.
        """
        store = self.store

        def run_drop_detection(scored_df: DataFrame, label: str) -> None:
            if now_micros is not None:
                scored_df = scored_df.withColumn(
                    "scored_at", timestamp_micros(lit(now_micros))
                )
            alerting.watch_for_drops(
                store, scored_df, label, self.rule, self.summariser
            )

        def run_idle_checks(check_micros: int) -> None:
            label = f"{IDLE_LABEL}{check_micros}"
            alerting.check_quiet_products(
                store, label, check_micros, self.rule, self.summariser
            )
            store.mirror(PRODUCT_ALERTS)

        store.mirror(PRODUCT_ALERTS)
        started_label = store[alerting.ALERT_LOG].last_label()
        if started_label and any(
            store[spec].last_label() != started_label for spec in _ALERT_TABLES
        ):
            # A partially committed load must complete before detector state can advance.
            if started_label.startswith(IDLE_LABEL):
                run_idle_checks(int(started_label.removeprefix(IDLE_LABEL)))
        elif now_micros is not None:
            run_idle_checks(now_micros)
        self._follow(run_drop_detection, *_ALERT_TABLES)

    def _score(
        self,
        sent_df: DataFrame,
        previous_df: DataFrame,
        label: str,
        replies_df: DataFrame | None,
        is_retry: bool = False,
    ) -> None:
        store = self.store
        new_df = sent_df.limit(0) if is_retry else sent_df
        record_requests = partial(
            analysis.record_requests, store, sent_df, label, self.batching
        )
        apply = partial(
            analysis.apply_replies,
            store,
            new_df,
            previous_df,
            self.catalogue,
            label,
            is_retry=is_retry,
        )
        if replies_df is None:
            model_replies_df = analysis.call_model(
                store, record_requests(), sent_df, self.model, label
            )
            apply(model_replies_df, by_name=True)
        else:
            run_concurrently(store.spark, [partial(apply, replies_df), record_requests])

    def _follow(
        self, job: Callable[[DataFrame, str], object], *output_specs: TableSpec
    ) -> None:
        store = self.store
        tables = [self.store[spec] for spec in output_specs]
        store.mirror(output_specs[0])
        for scored_df, label in iter_unprocessed_loads(
            store[analysis.SCORED_LOG], tables
        ):
            job(scored_df, label)
            store.mirror(output_specs[0])
