from datetime import UTC, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import spark_partition_id

from plaudit import schemas
from plaudit.sources.archive import load
from plaudit.sources.database import Database, in_process_database
from plaudit.sources.store import PRODUCT_ALERTS, REVIEWS, Store
from tests.builders import at, make_df, review, values
from tests.comparison import assert_same_rows


@pytest.fixture
def database(spark):
    with in_process_database(spark) as db:
        db.create(REVIEWS)
        yield db


def test_upsert_round_trips_all_values_and_is_idempotent(spark, awkward, database):
    max_timestamp = datetime(9999, 12, 31, 23, 59, 59, 999_999, UTC)
    boundary_df = make_df(
        spark, schemas.REVIEWS, [review(-(2**63), "\0 ", reviewed_at=max_timestamp)]
    )
    reviews = load(spark, awkward, "reviews").unionByName(boundary_df)
    for _ in range(2):
        database.create(REVIEWS)
        database.upsert(REVIEWS, reviews)
        assert_same_rows(database.read(REVIEWS), reviews)


def test_read_partitions_are_balanced_with_skewed_keys(spark, awkward, database):
    database.upsert(REVIEWS, load(spark, awkward, "reviews"))
    partition_sizes = values(
        database.read(REVIEWS).groupBy(spark_partition_id()).count(), "count"
    )
    assert len(partition_sizes) == database.connections
    assert max(partition_sizes) - min(partition_sizes) < database.connections


def test_upsert_deduplicates_rows_staged_by_task_retry(spark, database):
    reviews = make_df(spark, schemas.REVIEWS, [review(1), review(2)])
    database.upsert(REVIEWS, reviews.unionByName(reviews))
    assert_same_rows(database.read(REVIEWS), reviews)


def test_not_null_violation_leaves_table_unchanged(spark, database):
    database.upsert(REVIEWS, make_df(spark, schemas.REVIEWS, [review(1, "kept")]))
    with pytest.raises(Py4JJavaError, match="NULL"):
        database.upsert(
            REVIEWS,
            make_df(spark, schemas.REVIEWS, [review(1, "new"), review(2, None)]),
        )
    assert values(database.read(REVIEWS), "body") == ["kept"]
    database.truncate(REVIEWS)
    assert database.read(REVIEWS).isEmpty()


def test_first_detected_is_insert_only(spark, database):
    def make_alerts(second):
        metrics = dict.fromkeys(
            ["previous_average", "current_average", "drop_percentage"], 1.0
        )
        timestamps = dict.fromkeys(["first_detected", "alerted_at"], at(second))
        fields = {"severity": "HIGH", "summary": "", **metrics, **timestamps}
        return make_df(
            spark,
            PRODUCT_ALERTS.schema,
            [{"product": p, **fields} for p in ("A", "O'B")],
        )

    database.create(PRODUCT_ALERTS)
    database.upsert(PRODUCT_ALERTS, make_alerts(9))
    database.upsert(PRODUCT_ALERTS, make_alerts(5))
    stored = database.read(PRODUCT_ALERTS)
    assert values(stored, "first_detected", "alerted_at") == [(at(9), at(5))] * 2


def test_replaying_old_batch_does_not_revert_mirror(spark, database):
    store = Store(spark, database=database)
    for label in ("old", "new", "old"):
        store[REVIEWS].upsert(
            make_df(spark, schemas.REVIEWS, [review(1, label)]), label
        )
        store.mirror(REVIEWS)
    assert values(database.read(REVIEWS), "body") == ["new"]


def test_unknown_database_requires_dialect(spark):
    with pytest.raises(ValueError, match="Dialect"):
        Database(spark, "jdbc:unknown:reviews")
