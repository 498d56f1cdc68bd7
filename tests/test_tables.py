import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from plaudit import schemas
from plaudit.jobs.schedule import iter_unprocessed_loads
from plaudit.sources import tables
from plaudit.sources.archive import load
from plaudit.sources.store import RESULT_TABLES, REVIEWS, Store
from plaudit.sources.tables import TableSpec
from tests.builders import make_df, review, values
from tests.comparison import assert_same_rows

KEY_VALUE_SCHEMA = schemas.build_schema(key=schemas.LONG, value=schemas.STRING)
KEYED = TableSpec("keyed", KEY_VALUE_SCHEMA, key="key")
LOG = TableSpec("log", KEY_VALUE_SCHEMA)


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(
        spark,
        KEY_VALUE_SCHEMA,
        [dict(zip(KEY_VALUE_SCHEMA.names, row)) for row in rows],
    )


def content(table, **options):
    return sorted(values(table.read(**options)))


def test_upsert_keeps_latest_value_and_is_idempotent_per_label(store, pairs):
    table = store[KEYED]
    table.upsert(pairs((1, "a"), (2, "a")), "first")
    table.upsert(pairs((2, "b"), (3, "b")), "second")
    table.upsert(pairs((3, "c")), "third")
    table.upsert(pairs((3, "ignored")), "second")
    assert content(table) == [(1, "a"), (2, "b"), (3, "c")]
    assert content(table, before="second") == [(1, "a"), (2, "a")]


def test_rejected_load_leaves_table_unchanged_and_can_be_retried(spark, store, pairs):
    store[KEYED].upsert(pairs((1, "a")), "first")
    with pytest.raises(PySparkException, match="keyed.value is required"):
        store[KEYED].upsert(pairs((1, "b"), (2, None)).repartition(2), "second")

    reopened_table = Store(spark, store.folder)[KEYED]
    assert content(reopened_table) == [(1, "a")]
    reopened_table.upsert(pairs((1, "b")), "second")
    assert content(store[KEYED]) == [(1, "b")]


def test_read_snapshot_is_isolated_from_later_writes(store, pairs):
    store[LOG].append(pairs((1, "a")), "first")
    snapshot_df = store[LOG].read()
    store[LOG].append(pairs((1, "a")), "second")
    assert content(store[LOG]) == [(1, "a")] * 2
    store[LOG].replace(pairs((9, "z")))
    assert (values(snapshot_df), content(store[LOG])) == ([(1, "a")], [(9, "z")])


def test_compaction_preserves_data_and_marks_old_loads_obsolete(
    store, pairs, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACTION_CHECK_LOADS", 3)
    table = store[KEYED]
    for load_no in range(6):
        table.upsert(pairs((0, f"v{load_no}"), (load_no + 1, "new")), f"load-{load_no}")
    expected = content(table)
    expected_previous = content(table, before="load-5")
    assert expected == [(0, "v5"), *((key, "new") for key in range(1, 7))]

    obsolete_paths = table.obsolete_paths()
    assert len(obsolete_paths) >= 3
    for path in obsolete_paths:
        shutil.rmtree(path)
    assert (content(table), content(table, before="load-5")) == (
        expected,
        expected_previous,
    )


def test_log_compaction_limits_folder_count_and_preserves_load_history(
    spark, store, pairs, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACTION_CHECK_LOADS", 2)
    monkeypatch.setattr(tables, "READER_GRACE_SECONDS", 0)
    for load_no in range(24):
        store[LOG].append(pairs((load_no, "a")), f"load-{load_no}")
    assert len(list(Path(store.folder, LOG.name).iterdir())) <= 8

    reopened_table = Store(spark, store.folder)[LOG]
    assert values(reopened_table.append(pairs((3, "again")), "load-3")) == [(3, "a")]
    assert content(reopened_table) == [(load_no, "a") for load_no in range(24)]
    assert sorted(
        values(reopened_table.read_range(after=5, through=23), "key")
    ) == list(range(5, 23))


def test_lagging_or_interrupted_job_receives_each_log_row_once(store, pairs):
    leading_table = store[TableSpec("ahead", KEY_VALUE_SCHEMA)]
    lagging_table = store[TableSpec("behind", KEY_VALUE_SCHEMA)]
    for load_no, label in enumerate("abcde"):
        store[LOG].append(pairs((load_no, label)), label)
    leading_table.append(pairs(), "c")
    lagging_table.append(pairs(), "a")
    store[LOG].compact()
    unprocessed_loads = iter_unprocessed_loads(
        store[LOG], [leading_table, lagging_table]
    )
    assert [
        (sorted(values(df, "value")), label) for df, label in unprocessed_loads
    ] == [
        (["b", "c"], "c"),
        (["d", "e"], "e"),
    ]


def test_rejects_invalid_write_mode_or_label(store, pairs):
    with pytest.raises(ValueError, match="has a key"):
        store[KEYED].append(pairs(), "label")
    with pytest.raises(ValueError, match="has no key"):
        store[LOG].upsert(pairs(), "label")
    with pytest.raises(ValueError, match="label consists of"):
        store[LOG].append(pairs(), "../elsewhere")


def test_reset_truncates_tables_and_allows_reapplying_a_load(spark, store):
    reviews_df = make_df(spark, schemas.REVIEWS, [review(1)])
    store[REVIEWS].upsert(reviews_df, "initial")
    store.set_up(reset=True)
    for spec in RESULT_TABLES:
        assert store[spec].read().isEmpty()
        assert store[spec].read().dtypes == schemas.empty(spark, spec.schema).dtypes
    store[REVIEWS].upsert(reviews_df, "initial")
    assert_same_rows(store[REVIEWS].read(), reviews_df)


def upsert_review(store, review_id, label):
    store[REVIEWS].upsert(
        make_df(store.spark, schemas.REVIEWS, [review(review_id)]), label
    )


def get_visible_review_ids(store):
    reviews_df, *_ = store.results()
    return sorted(values(reviews_df, "review_id"))


def test_results_exclude_load_until_it_completes(spark, store):
    reader = Store(spark, store.folder)
    upsert_review(store, 1, "single-table")
    with store.loading("running"):
        upsert_review(store, 2, "running")
        store[REVIEWS].compact()
        assert get_visible_review_ids(reader) == [1]
    assert get_visible_review_ids(reader) == [1, 2]


def test_abandoned_load_does_not_block_later_loads(store):
    with pytest.raises(OSError), store.loading("given-up"):
        upsert_review(store, 1, "given-up")
        raise OSError("injected crash")
    assert get_visible_review_ids(store) == []
    with store.loading("next"):
        upsert_review(store, 2, "next")
    assert get_visible_review_ids(store) == [1, 2]


def test_results_exclude_load_committed_during_listing(store, monkeypatch):
    def list_labels_with_concurrent_load():
        with store.loading("meanwhile"):
            upsert_review(store, 2, "meanwhile")
        return []

    upsert_review(store, 1, "earlier")
    monkeypatch.setattr(
        store[RESULT_TABLES[-1]], "labels", list_labels_with_concurrent_load
    )
    assert get_visible_review_ids(store) == [1]
