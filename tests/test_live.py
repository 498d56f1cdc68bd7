"""Tests for streaming with a live model client and wall-clock idle checks."""

import json
import time
from concurrent.futures import Future
from datetime import UTC, datetime, timedelta
from functools import partial
from threading import Event

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from plaudit import schemas
from plaudit.drops.blocks import BLOCK_ROWS_CONF
from plaudit.drops.detector import ALERT_COLUMNS, Detection
from plaudit.drops.summaries import ModelSummaries
from plaudit.jobs import alerting, analysis
from plaudit.jobs.consumer import Consumer
from plaudit.jobs.dashboards import Tables
from plaudit.models import offline
from plaudit.models.inference import Model
from plaudit.operators.ranking import ranking_history
from plaudit.queries import drops, streams
from plaudit.queries.common_sql import DECODED_CTE, REVIEW_COLUMNS, build_query
from plaudit.queries.consumer import live_model_stream
from plaudit.settings import DropRule, Flushing
from plaudit.sources.database import in_process_database
from plaudit.sources.store import PRODUCT_RANKING, REVIEWS, REVIEW_ANALYSIS, Store
from plaudit.sources.topics import read_folder_stream
from plaudit.streaming import sinks
from plaudit.streaming.consumer import start_consumer
from plaudit.streaming.runner import await_batch
from plaudit.streaming.scored import start_clocked_detector
from tests import builders
from tests.builders import (
    at,
    catalogue,
    message,
    make_scored_log,
    scoring,
    values,
    write_archive,
)
from tests.comparison import assert_same_rows, run_sql

MICROS_PER_SECOND = 1_000_000


def await_batches(query, count):
    def count_completed_batches():
        return query.lastProgress["batchId"] + 1 if query.lastProgress else 0

    target = count_completed_batches() + count
    deadline = time.monotonic() + 120
    while count_completed_batches() < target:
        assert not query.awaitTermination(0.2) and time.monotonic() < deadline


@pytest.mark.together
def test_idle_timer_fires_once_after_timeout_and_before_newer_reviews(spark, store):
    rule = DropRule(baseline_size=3, window_size=2)

    def run_load(second, scores=(), first_seq=0):
        log = make_scored_log(spark, scores, first_seq)
        alerting.watch_for_drops(
            store, log, f"at-{second}", rule, now_micros=second * MICROS_PER_SECOND
        )
        events = (
            store[alerting.ALERT_LOG].read_load(f"at-{second}").orderBy("alert_seq")
        )
        return values(events, "seq", "raised_by", "drop_percentage")

    assert run_load(0, [80, 80, 80, 40, 40], first_seq=1) == [(5, "review", 50.0)]
    assert not alerting.has_timed_out_product(
        store, "next", rule, 10 * MICROS_PER_SECOND - 1
    )
    assert run_load(10) == [(5, "idle", 50.0)]
    assert not alerting.has_timed_out_product(
        store, "next", rule, 99 * MICROS_PER_SECOND
    )
    assert run_load(100, [100], first_seq=6) == []
    assert run_load(130, [20], first_seq=7) == [(7, "review", 29.41)]


def test_idle_timers_match_replay_with_trailing_idle_period(spark, tmp_path):
    rule = DropRule(baseline_size=3, window_size=2, idle_seconds=8)
    histories = {
        "FALLS": [80, 80, 80, 40, 40],
        "RALLIES": [80, 80, 80, 40, 40, 100],
        "NEW": [9],
    }
    rows = [
        scoring(10 * position + product_index, score, product=product, scored_at=at(0))
        for product_index, (product, scores) in enumerate(histories.items())
        for position, score in enumerate(scores)
    ]
    archive = write_archive(tmp_path, scored_reviews=rows)
    alerts = streams.live_idle_timers(spark, archive, rule=rule)
    assert_same_rows(alerts, drops.idle_recheck(spark, archive, rule))
    assert values(alerts.filter("raised_by = 'idle'"), "product") == ["FALLS"]


def test_idle_timers_split_skewed_product_across_tasks(spark, store, tmp_path):
    rule = DropRule(baseline_size=3, window_size=2, idle_seconds=2)
    scores = [80] * 9 + [20] * 7
    rows = [scoring(seq, score, scored_at=at(0)) for seq, score in enumerate(scores)]
    archive = write_archive(tmp_path / "archive", scored_reviews=rows)
    with builders.session_conf(spark, {BLOCK_ROWS_CONF: "10"}):
        alerts = streams.live_idle_timers(
            spark, archive, store.folder, pieces=1, rule=rule
        )
    assert_same_rows(alerts, drops.idle_recheck(spark, archive, rule))
    assert values(alerts.filter("raised_by = 'idle'"), "seq") == [15]
    assert values(store[alerting.DETECTOR_STATES].read(), "product") == ["SKY"]


@pytest.mark.together
def test_idle_period_ended_by_new_review_still_triggers_check(spark, store, tmp_path):
    rule = DropRule(baseline_size=3, window_size=2, idle_seconds=1)
    topic = tmp_path / "topic"
    for first_seq, scores in [(1, [80, 80, 80, 40, 40]), (6, [40])]:
        make_scored_log(spark, scores, first_seq).write.parquet(
            str(topic / str(first_seq))
        )
        stream = read_folder_stream(spark, str(topic), schemas.SCORED_REVIEWS)
        query = start_clocked_detector(store, stream, rule, interval_seconds=10**6)
        await_batch(query)
        query.stop()
        time.sleep(rule.idle_seconds)
    events = store[alerting.ALERT_LOG].read().orderBy("alert_seq")
    assert values(events, "seq", "raised_by") == [(5, "review"), (5, "idle")]


@pytest.mark.together
def test_recorded_idle_period_between_loads_is_checked_once(spark, store):
    rule = DropRule(baseline_size=3, window_size=2)

    def run_load(scores, first_seq):
        label = f"from-{first_seq}"
        log = make_scored_log(spark, scores, first_seq)
        alerting.watch_with_recorded_silences(store, log, label, rule)
        return values(store[alerting.ALERT_LOG].read_load(label), "seq", "raised_by")

    # ``make_scored_log`` uses each row's seq as its arrival time in seconds.
    assert run_load([80, 80, 80, 40, 40], first_seq=1) == [(5, "review")]
    assert run_load([40], first_seq=15) == [(5, "idle")]
    assert run_load([40, 40], first_seq=24) == [(25, "review")]


def make_length_scoring_model():
    def score_reviews(request):
        reviews = json.loads(request.prompt.rpartition("\n")[2])
        scores = (
            {"id": review["id"], "sentimentScore": len(review["body"])}
            for review in reviews
        )
        return offline.envelope([{**score, "product": "SKY"} for score in scores])

    return Model(lambda: score_reviews)


@pytest.mark.together
def test_edit_within_window_is_matched_consistently_across_load_boundaries(spark):
    messages = [
        message(1, id=1, body="first"),
        message(2, second=9, id=1, body="the edit"),
    ]
    for loads in ([messages], [messages[:1], messages[1:]]):
        consumer = Consumer(
            Store(spark), catalogue(spark, "SKY"), make_length_scoring_model()
        )
        for load_id, rows in enumerate(loads):
            consumer.process(
                builders.make_df(spark, schemas.REVIEW_MESSAGES, rows), str(load_id)
            )
        analysis_df = consumer.store[REVIEW_ANALYSIS].read()
        assert values(analysis_df, "body", "sentiment_score") == [("first", 8)]


@pytest.mark.together
def test_ingestion_and_idle_checks_continue_while_model_is_blocked(
    spark, store, tmp_path
):
    rule = DropRule(baseline_size=3, window_size=2, idle_seconds=3)
    topic = tmp_path / "topic"
    consumer = Consumer(
        store, catalogue(spark, "SKY"), make_length_scoring_model(), rule=rule
    )
    outage, model_blocked = Future(), Event()

    def publish(first_offset, *lengths):
        rows = [
            message(n, id=n, body="x" * size)
            for n, size in enumerate(lengths, first_offset)
        ]
        pq.write_table(
            builders.make_arrow_table(schemas.REVIEW_MESSAGES, rows), tmp_path / "next"
        )
        (tmp_path / "next").rename(topic / str(first_offset))

    def await_model():
        if store[analysis.SCORED_LOG].labels():
            model_blocked.set()
            outage.result()

    topic.mkdir()
    publish(1, 80, 80, 80, 40, 40)
    stream = read_folder_stream(spark, str(topic), schemas.REVIEW_MESSAGES)
    run_sinks = partial(
        sinks.running, consumer, stream, flushing=Flushing(0, 0, 0, 0, 0)
    )
    with run_sinks(await_model=await_model) as queries:
        try:
            queries.catch_up()
            idle_deadline = datetime.now(UTC) + timedelta(seconds=rule.idle_seconds)
            publish(6, 90)
            assert model_blocked.wait(120)
            queries.reviews.processAllAvailable()
            await_batch(queries.alerts, idle_deadline)
        finally:
            outage.cancel()
    assert [table.count() for table in Tables.of(store)] == [6, 5, 5, 1]
    assert sorted(values(store[alerting.ALERT_LOG].read(), "raised_by")) == [
        "idle",
        "review",
    ]

    with run_sinks() as queries:
        queries.catch_up()
    running_totals = values(store[PRODUCT_RANKING].read().orderBy("seq"), "sum_score")
    assert running_totals == [80, 160, 240, 280, 320, 410]


def test_live_consumer_calls_models_runs_timers_and_mirrors_to_database(
    spark, tmp_path
):
    bodies = ["x" * 80] * 3 + ["bugs".ljust(40)] * 2
    messages = [message(n, id=n, body=body) for n, body in enumerate(bodies)]
    (tmp_path / "topic").mkdir()
    pq.write_table(
        builders.make_arrow_table(schemas.REVIEW_MESSAGES, messages),
        tmp_path / "messages",
    )

    with in_process_database(spark) as database:
        store = Store(spark, str(tmp_path / "store"), database)
        consumer = Consumer(
            store,
            catalogue(spark, "SKY"),
            model=make_length_scoring_model(),
            summariser=ModelSummaries(offline.SUMMARY_MODEL),
            rule=DropRule(baseline_size=3, window_size=2, idle_seconds=1),
        )
        stream = read_folder_stream(
            spark, str(tmp_path / "topic"), schemas.REVIEW_MESSAGES
        )
        query = start_consumer(consumer, stream, interval_seconds=0.2, idle_checks=True)
        try:
            await_batches(query, 2)
            (tmp_path / "messages").rename(tmp_path / "topic" / "0")
            await_batches(query, 4)
        finally:
            query.stop()

        events = store[alerting.ALERT_LOG].read().orderBy("alert_seq")
        assert values(events, "raised_by", "summary") == [
            ("review", "Complaints centre on: bugs. New since the last summary: bugs."),
            ("idle", "Complaints centre on: bugs. Nothing new has come up."),
        ]
        assert store[PRODUCT_RANKING].read().agg(F.max("sum_score")).first()[0] == 320
        for mirrored, stored in zip(
            Tables.in_database(database), Tables.of(store), strict=True
        ):
            assert_same_rows(mirrored, stored)


@pytest.mark.together
def test_live_model_stream_scores_or_queues_every_review(spark, sample, store):
    overview = live_model_stream(spark, sample, store.folder)
    expected = run_sql(
        sample, build_query(DECODED_CTE, f"SELECT {REVIEW_COLUMNS} FROM last_valid")
    )
    assert_same_rows(store[REVIEWS].read(), expected)

    analysed_ids = store[REVIEW_ANALYSIS].read().select("review_id")
    processed_ids = analysed_ids.union(
        analysis.retry_queue(store).select("review_id")
    ).distinct()
    assert_same_rows(processed_ids, expected.select(["review_id"]))
    assert sum(values(overview, "analysed_reviews")) == analysed_ids.count() > 0

    log = store[analysis.SCORED_LOG].read()
    assert_same_rows(store[PRODUCT_RANKING].read(), ranking_history(log))
    logged_alerts = (
        store[alerting.ALERT_LOG].read().filter("summarised").select(*ALERT_COLUMNS)
    )
    assert_same_rows(logged_alerts, Detection(log).alerts().select(*ALERT_COLUMNS))
