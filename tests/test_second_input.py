"""Reruns with the same input are idempotent; different input is applied or rejected, never ignored."""

import pytest

from plaudit.jobs.consumer import CONSUMER_TABLES
from plaudit.queries import consumer, datasets, scoring, streams
from plaudit.settings import DropRule
from plaudit.sources.store import RESULT_TABLES, Store
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(
    "query",
    [
        consumer.rescore_unscored,
        consumer.end_to_end_backfill,
        scoring.model_inference,
        scoring.hosted_model_scoring,
        datasets.generate_labelled_text,
    ],
)
def test_second_archive_is_applied_idempotently(
    spark, awkward, other, tmp_path, side_by_side, query
):
    def check(query):
        reused_path = tmp_path / query.__name__
        fresh_store = Store(spark)
        query(spark, awkward, str(reused_path))
        expected = query(spark, other, fresh_store.folder).drop("action").toArrow()
        assert_same_rows(query(spark, other, str(reused_path)).drop("action"), expected)

        files_before = sorted(reused_path.rglob("*"))
        assert_same_rows(query(spark, other, str(reused_path)).drop("action"), expected)
        assert sorted(reused_path.rglob("*")) == files_before
        if query is consumer.end_to_end_backfill:
            for spec in RESULT_TABLES:
                assert_same_rows(
                    Store(spark, str(reused_path))[spec].read(),
                    fresh_store[spec].read(),
                )

    side_by_side(check)


@pytest.mark.together
def test_replay_rejects_changed_input_or_settings_until_reset(
    spark, awkward, other, store
):
    streams.stream_drop_alerts(spark, awkward, store.folder, pieces=1)
    for archive, rule in [(other, DropRule()), (awkward, DropRule(threshold_pct=5))]:
        with pytest.raises(ValueError, match="reset it"):
            streams.stream_drop_alerts(
                spark, archive, store.folder, pieces=1, rule=rule
            )

    store.set_up(reset=True)
    assert not any(store[spec].labels() for spec in CONSUMER_TABLES)
    alerts_df = streams.stream_drop_alerts(spark, other, store.folder, pieces=1)
    assert_same_rows(alerts_df, streams.stream_drop_alerts(spark, other, pieces=1))
