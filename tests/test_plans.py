"""Tests for physical query plans and their intermediate storage."""

import pytest
from pyspark.sql.functions import lit, reflect

from plaudit.folders import Folder
from plaudit.plans import shapes
from plaudit.plans.shared_storage import (
    checkpointed,
    materialised,
    scratch_scope,
    get_shared_folder,
)
from plaudit.queries import drops, reports, scoring
from plaudit.sources.archive import load
from tests.builders import session_conf


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def no_automatic_broadcast(spark):
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_report_prunes_columns_and_pushes_down_filters(spark, sample, plan_of):
    plan = plan_of(reports.sentiment_breakdown(spark, sample, products="SKY"))
    assert "ReadSchema: struct<product:string,sentiment:string>" in plan
    assert "EqualTo(product,SKY)" in plan


def test_numeric_report_does_not_shuffle_review_text(spark, sample, plan_of):
    plan = plan_of(reports.weighted_vs_unweighted(spark, sample))
    assert "partial_max_by(weight" in plan and "max_by(body" not in plan


def test_per_product_limit_is_applied_before_shuffle(spark, sample, plan_of):
    assert "row_number(), 60, Partial" in plan_of(drops.warmup_baseline(spark, sample))


def test_limit_above_window_group_threshold_uses_salting(spark, sample, plan_of):
    with session_conf(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "10"}):
        baselines = drops.warmup_baseline(spark, sample)
    assert "xxhash64" in plan_of(baselines)
    assert sorted(baselines.collect()) == sorted(
        drops.warmup_baseline(spark, sample).collect()
    )


def test_lexicon_is_broadcast_only_within_size_limit(
    spark, sample, plan_of, no_automatic_broadcast, monkeypatch
):
    assert "Broadcast" in plan_of(scoring.score_sentiment(spark, sample))
    monkeypatch.setattr(shapes, "LOOKUP_BYTES", 100)
    assert "Broadcast" not in plan_of(scoring.score_sentiment(spark, sample))


def test_derived_dataframe_is_broadcast_only_within_row_limit(
    spark, plan_of, no_automatic_broadcast, small_tasks
):
    def build_join(count):
        return spark.range(10**6).join(
            shapes.broadcast_if_small(spark.range(count), 1_000), "id"
        )

    assert "Broadcast" in plan_of(build_join(1_000))
    assert "Broadcast" not in plan_of(build_join(1_001))


def test_only_scans_with_too_few_splits_are_repartitioned(spark, sample, plan_of):
    assert "Exchange" in plan_of(shapes.spread(load(spark, sample, "reviews")))
    assert "Exchange" not in plan_of(
        shapes.spread(load(spark, sample, "sentiment_lexicon"))
    )
    assert "Exchange" not in plan_of(shapes.spread(spark.range(10**9)))


@pytest.mark.parametrize("stored", [checkpointed, materialised])
def test_materialised_dataframe_is_computed_once(spark, stored):
    random_uuid = reflect(lit("java.util.UUID"), lit("randomUUID"))
    df = stored(spark.range(3).select(random_uuid.alias("id")))
    assert df.union(df).distinct().count() == 3
    assert stored(df) is df


def test_scratch_scope_deletes_only_its_own_files_from_shared_storage(spark):
    def exists(path):
        folder, _, name = path.rpartition("/")
        return Folder(spark, folder).holds(name)

    outer_file = materialised(spark.range(1)).inputFiles()[0]
    with scratch_scope(spark):
        (df,) = shapes.run_concurrently(spark, [lambda: materialised(spark.range(1))])
        scoped_file = df.inputFiles()[0]
        assert (
            exists(scoped_file)
            and get_shared_folder(spark).removeprefix("file:") in scoped_file
        )
    assert exists(outer_file) and not exists(scoped_file)


def test_folder_lists_names_with_special_characters(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "a, b%20é"))
    assert folder.names() == []
    folder.create()
    assert folder.names() == []
    for name in ("z}", "x,y", "1 2"):
        (tmp_path / "a, b%20é" / name).mkdir()
    assert folder.names() == ["1 2", "x,y", "z}"]
