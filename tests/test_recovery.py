"""Jobs that die between two of their writes, and are run again, lose and double nothing."""

import pytest

from plaudit.jobs import analysis, dashboards, history, ingest
from plaudit.jobs.alerting import ALERT_LOG, DETECTOR_STATES
from plaudit.queries import (
    consumer,
    consumer_sql,
    drops,
    messages_sql,
    rankings_sql,
    scoring_sql,
    streams,
    streams_sql,
)
from plaudit.queries.inputs import load_result_tables
from plaudit.sources.archive import load_scored_log
from plaudit.sources.store import (
    PRODUCT_ALERTS,
    PRODUCT_RANKING,
    RESULT_TABLES,
    REVIEW_ANALYSIS,
    Store,
)
from plaudit.streaming import counters
from tests.builders import values
from tests.comparison import assert_same_rows, run_sql


def unscored(store):
    return analysis.retry_queue(store).drop("weight", "reviewed_at")


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (streams.stream_ranking, history.RANKING_TOTALS),
        (streams.stream_rolling_average, history.LATEST_SCORES),
        (streams.late_reviews, history.LATEST_REVIEWS),
        (streams.stream_drop_alerts, DETECTOR_STATES),
        (streams.stream_idle_recheck, DETECTOR_STATES),
        (streams.drop_detection_job, PRODUCT_ALERTS),
        (streams.stream_leaderboard, counters.LIVE_TOTALS),
        (streams.stream_sentiment_breakdown, counters.LABEL_COUNTS),
        (streams.tumbling_batches, counters.BATCH_COUNTS),
        (streams.stream_ingest, ingest.REJECTED_MESSAGES),
        (streams.upsert_alerts, PRODUCT_ALERTS),
    ],
    ids=lambda it: getattr(it, "__name__", None) or it.name,
)
def test_a_stream_resumes_after_a_crash(
    spark, awkward, crash, side_by_side, query, table
):
    def check(query, table):
        store = Store(spark)
        with crash(store, table.name, 2):
            query(spark, awkward, store.folder, pieces=4)
        expected = run_sql(awkward, getattr(streams_sql, query.__name__.upper()))
        assert_same_rows(query(spark, awkward, store.folder, pieces=4), expected)

    side_by_side(check)


@pytest.mark.together
def test_the_consumer_resumes_after_crashes_in_every_stage(spark, sample, store, crash):
    for table in (
        analysis.SCORED_LOG,
        REVIEW_ANALYSIS,
        ALERT_LOG,
        history.RANKING_TOTALS,
    ):
        with crash(store, table.name, 1):
            consumer.end_to_end_stream(spark, sample, store.folder, pieces=3)
    overview = consumer.end_to_end_stream(spark, sample, store.folder, pieces=3)

    assert_same_rows(overview, run_sql(sample, consumer_sql.END_TO_END_STREAM))
    assert_same_rows(
        store[REVIEW_ANALYSIS].read(), run_sql(sample, consumer_sql.STREAM_ANALYSIS)
    )
    assert_same_rows(unscored(store), run_sql(sample, scoring_sql.UNSCORED_REVIEWS))
    rejected = store[ingest.REJECTED_MESSAGES].read()
    assert_same_rows(rejected, run_sql(sample, messages_sql.REJECTED_MESSAGES))


@pytest.mark.together
def test_a_backfill_completes_after_a_crash_and_equals_the_stream(
    spark, awkward, store, crash
):
    with crash(store, history.RANKING_TOTALS.name, 1):
        consumer.end_to_end_backfill(spark, awkward, store.folder)
    assert not store[PRODUCT_RANKING].read().isEmpty()
    assert all(shown.isEmpty() for shown in dashboards.Tables.of(store))

    standings = consumer.end_to_end_backfill(spark, awkward, store.folder)
    assert_same_rows(standings, run_sql(awkward, consumer_sql.END_TO_END_BACKFILL))

    streamed = Store(spark)
    consumer.end_to_end_stream(spark, awkward, streamed.folder, pieces=4)
    logs = [
        analysis.SCORED_LOG,
        analysis.REJECTED_ENTRIES,
        analysis.UNREADABLE_REPLIES,
        ALERT_LOG,
    ]
    for spec in [*RESULT_TABLES, *logs]:
        assert not store[spec].read().isEmpty()
        assert_same_rows(store[spec].read(), streamed[spec].read())
    assert_same_rows(unscored(streamed), run_sql(awkward, scoring_sql.UNSCORED_REVIEWS))


@pytest.mark.together
def test_a_scheduled_run_completes_the_one_that_died_before_it(
    spark, awkward, store, crash
):
    log = load_scored_log(spark, awkward)
    history.extend_ranking_through(store, log, -100)
    with crash(store, history.RANKING_TOTALS.name, 1):
        history.extend_ranking_through(store, log, 3_000)
    for last_seq in (10**6, 10**6, 5_000):
        history.extend_ranking_through(store, log, last_seq)
    assert_same_rows(
        store[PRODUCT_RANKING].read(), run_sql(awkward, rankings_sql.RUNNING_RANKING)
    )


@pytest.mark.together
def test_dashboards_switch_to_a_refresh_only_once_it_is_complete(
    spark, awkward, store, crash
):
    def shown(report):
        return set(values(dashboards.read_report(store, report), "product"))

    tables = load_result_tables(spark, awkward)
    dashboards.refresh(store, tables, products=["MINE"])
    with crash(store, "review_feed", 1):
        dashboards.refresh(store, tables, products=["ÉTÉ"])
    assert shown("raw_scores") == shown("best_reviews") == {"MINE"}
    assert len(shown("product_leaderboard")) > 1

    dashboards.refresh(store, tables, products=["ÉTÉ"])
    assert shown("raw_scores") == shown("review_feed") == {"ÉTÉ"}


@pytest.mark.parametrize(
    "query",
    [drops.adaptive_baseline, drops.trailing_weighted_mean, drops.complaint_summary],
)
def test_a_result_is_rebuilt_when_executors_lose_their_data(
    spark, awkward, small_tasks, query
):
    result = query(spark, awkward)
    before = sorted(result.collect())

    context = spark.sparkContext._jsc
    executor = context.sc().env()
    executor.mapOutputTracker().removeOutputsOnExecutor(executor.executorId())
    for cached in context.getPersistentRDDs().values():
        cached.unpersist(True)
    assert before and sorted(result.collect()) == before
