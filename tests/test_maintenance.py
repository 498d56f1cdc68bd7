"""Tests for quarantine replay, compaction and serving reports from a store."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from plaudit import schemas
from plaudit.folders import Folder
from plaudit.jobs import dashboards, history, ingest, maintenance
from plaudit.operators.ranking import ranking_history
from plaudit.queries import reports
from plaudit.queries.inputs import build_result_store
from plaudit.sources.store import PRODUCT_RANKING, REVIEWS, REVIEW_ANALYSIS, Store
from plaudit.sources.tables import ParquetTable
from tests.builders import at, catalogue, make_df, message, scoring, values
from tests.comparison import assert_same_rows

SECONDS_PER_DAY = 86_400


def fail(*_):
    raise OSError("injected crash")


def list_parquet_files(folder):
    return sorted(map(str, Path(folder).rglob("*.parquet")))


@pytest.fixture
def log(spark):
    rows = [
        scoring(n, n, review_id=n % 5, reviewed_at=at(n % 2 * SECONDS_PER_DAY))
        for n in range(30)
    ]
    return make_df(spark, schemas.SCORED_REVIEWS, rows)


def load_incrementally(store, log, *last_seqs):
    for last_seq in last_seqs:
        ingest.store_scorings_through(store, log, last_seq)
        history.extend_ranking_through(store, log, last_seq)


def test_quarantine_replay_keeps_newer_versions_and_recovers_from_crash(
    spark, store, monkeypatch
):
    inputs = [
        (1, "NEW"),
        (1, "SKY"),
        (2, "SKY"),
        (2, "NEW"),
        (3, "NEW"),
        (3, "NEW"),
        (4, "NEVER"),
    ]
    rows = [
        message(n, id=id_, product=code, body=str(n))
        for n, (id_, code) in enumerate(inputs)
    ]
    raw_df = make_df(spark, schemas.REVIEW_MESSAGES, rows)
    new_catalogue = catalogue(spark, "SKY", "NEW")
    ingest.store_messages(
        store, ingest.decode_for_storage(raw_df, catalogue(spark, "SKY")), "first"
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ParquetTable, "replace", fail)
        maintenance.replay_quarantine(store, new_catalogue)

    outcomes = values(
        maintenance.replay_quarantine(store, new_catalogue).orderBy("msg_offset"),
        "outcome",
    )
    assert outcomes == ["superseded", "updated", "superseded", "updated", "rejected"]
    assert values(store[REVIEWS].read().orderBy("review_id"), "body") == ["1", "3", "5"]
    assert values(store[ingest.REJECTED_MESSAGES].read(), "payload") == [
        rows[-1]["payload"]
    ]


def test_compaction_removes_superseded_rows_and_allows_further_loads(spark, store, log):
    load_incrementally(store, log, 5, 12, 20)
    assert maintenance.compact(store) == []
    (file,) = list_parquet_files(f"{store.folder}/review_analysis")
    assert spark.read.parquet(file).count() == 5
    assert len(list_parquet_files(f"{store.folder}/product_ranking")) == 2
    day_df = store[PRODUCT_RANKING].read_day(date(2025, 3, 2))
    assert (day_df.count(), len(day_df.inputFiles())) == (10, 1)

    reopened_store = Store(spark, store.folder)
    history.extend_ranking(reopened_store, log.filter("seq <= 5"), "through-seq-5")
    load_incrementally(reopened_store, log, 12, 29)
    assert_same_rows(store[PRODUCT_RANKING].read(), ranking_history(log))


def test_compaction_is_crash_safe_and_deletes_only_owned_files(
    spark, store, log, monkeypatch
):
    load_incrementally(store, log, 12, 29)
    store_copy = Store(spark, shutil.copytree(store.folder, f"{store.folder}-copy"))
    copied_files = list_parquet_files(store_copy.folder)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "write_text", fail)
        maintenance.compact(store_copy)
    assert_same_rows(store_copy[PRODUCT_RANKING].read(), ranking_history(log))

    retained = maintenance.compact(store_copy)
    assert (
        sorted(file for path in retained for file in list_parquet_files(path))
        == copied_files
    )
    assert_same_rows(store_copy[REVIEW_ANALYSIS].read(), store[REVIEW_ANALYSIS].read())


def test_compaction_raises_while_load_is_in_progress(store, log):
    with pytest.raises(RuntimeError, match="running"), store.loading("running"):
        store[REVIEW_ANALYSIS].upsert(log, "running", order="seq")
        maintenance.compact(store)


@pytest.mark.together
def test_report_is_ordered_and_reads_only_its_source_table(
    spark, awkward, empty, tmp_path
):
    store = build_result_store(spark, awkward)
    feed = dashboards.report(store, "review_feed", ["MINE"])
    assert all("/review_analysis/" in file for file in feed.inputFiles())
    assert_same_rows(feed, reports.review_feed(spark, awkward, ["MINE"]), ordered=True)
    scan_df = reports.scan_tables(spark, empty, store.folder)
    assert_same_rows(scan_df, reports.scan_tables(spark, awkward))

    with pytest.raises(LookupError, match="no report"):
        dashboards.report(store, "feed")
    with pytest.raises(FileNotFoundError, match="review_analysis"):
        dashboards.report(Store(spark, str(tmp_path / "absent")), "review_feed")
    assert not (tmp_path / "absent").exists()
