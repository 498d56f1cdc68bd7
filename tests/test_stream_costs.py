"""Performance tests that guard against redundant work and low parallelism in the consumer."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import length, raise_error, sha2

from plaudit import schemas
from plaudit.drops.summaries import RecordedSummaries
from plaudit.folders import Folder
from plaudit.functions import strict_json
from plaudit.jobs import overview
from plaudit.jobs.dashboards import Tables
from plaudit.operators import messages
from plaudit.sources.store import REVIEWS, REVIEW_ANALYSIS
from plaudit.sources.topics import read_folder_stream
from plaudit.streaming import runner
from plaudit.streaming.replay import Feed
from tests import builders
from tests.builders import catalogue, make_df, message, review, values


def get_optimised_plan(df, capsys):
    df.explain("cost")
    return capsys.readouterr().out.partition("== Physical Plan ==")[0]


def test_typical_message_is_decoded_without_variant_parsing(spark, monkeypatch):
    original_parse = strict_json._parse_fields
    error_expr = raise_error("read as VARIANT").cast("string")
    monkeypatch.setattr(
        strict_json, "_parse_fields", lambda _, types: original_parse(error_expr, types)
    )
    raw_df = make_df(
        spark, schemas.REVIEW_MESSAGES, [message(1, body='so "good"', extra=[1])]
    )
    decoded_df = messages.decode(raw_df, catalogue(spark, "SKY"))
    assert values(decoded_df, "body", "reason") == [('so "good"', None)]


def test_recorded_summary_envelope_is_parsed_once(spark, capsys):
    # Synthetic reply.
    reply = {"reply_id": 1, "product": "SKY", "request_no": 1}
    reply["envelope"] = builders.envelope({"summary": "bugs"})
    alerts_df = spark.sql(
        "SELECT 'SKY' AS product, 1L AS alert_seq, array('bad') AS bodies"
    )
    summarised_df = RecordedSummaries(make_df(spark, schemas.SUMMARY_REPLIES, [reply]))(
        alerts_df
    )
    assert values(summarised_df, "summary") == ["bugs"]
    assert get_optimised_plan(summarised_df, capsys).count("$[0].text") == 1


def test_large_replay_file_has_multiple_row_groups_for_parallel_reads(
    spark, store, tmp_path
):
    df = spark.range(400_000, numPartitions=1).withColumn(
        "text", sha2(F.hex("id"), 256)
    )
    feed = Feed.in_order(store, "rows", "all", df, "id", pieces=1)
    assert feed.waiting().count() == 400_000
    (staged_file,) = tmp_path.rglob("part-*.parquet")
    assert pq.read_metadata(staged_file).num_row_groups >= 3


def test_upsert_selects_latest_row_per_key_without_per_column_max_by(
    spark, store, capsys, monkeypatch
):
    original_write, plans = Folder.write, []

    def capture_plan_and_write(folder, name, writer):
        plans.append(get_optimised_plan(writer._df, capsys))
        original_write(folder, name, writer)

    monkeypatch.setattr(Folder, "write", capture_plan_and_write)
    reviews_df = make_df(
        spark,
        schemas.REVIEWS,
        [review(1, "edited"), review(1, "old"), review(2, "one")],
    )
    store[REVIEWS].upsert(
        reviews_df.withColumn("msg_offset", length("body")), "all", "msg_offset"
    )
    stored_df = store[REVIEWS].read(hidden=True).orderBy("review_id")
    assert values(stored_df, "body", "msg_offset") == [("edited", 6), ("one", 3)]
    assert "max_by(body" not in plans[0] and "max_by(" in plans[0]


def test_backlog_scans_reviews_once(spark, store, capsys):
    store.set_up()
    store[REVIEWS].upsert(
        make_df(spark, schemas.REVIEWS, [review(1), review(2)]), "all"
    )
    scored_df = make_df(
        spark, schemas.SCORED_REVIEWS, [builders.scoring(1, 50, product="MINE")]
    )
    store[REVIEW_ANALYSIS].upsert(scored_df, "all")
    backlog_df = overview.compute_backlog(Tables.of(store))
    counts = values(
        backlog_df, "product", "stored_reviews", "analysed_reviews", "unanalysed"
    )
    assert sorted(counts) == [("MINE", 0, 1, 0), ("SKY", 2, 0, 1)]
    assert get_optimised_plan(backlog_df, capsys).count("verified_purchase") == 1


def test_idle_query_waits_between_source_polls(spark, store, tmp_path):
    (tmp_path / "topic").mkdir()
    stream_df = read_folder_stream(
        spark, str(tmp_path / "topic"), schemas.REVIEW_MESSAGES
    )
    query = runner.start(stream_df, store, "idle", lambda *_: None, interval_seconds=0)
    try:
        assert 100 <= query._jsq.streamingQuery().trigger().intervalMs() <= 500
    finally:
        query.stop()
