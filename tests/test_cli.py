import pyarrow.parquet as pq
import pytest

from plaudit import queries, schemas
from plaudit.cli import main
from plaudit.jobs import analysis, dashboards
from plaudit.sources.store import PRODUCT_ALERTS, RESULT_TABLES
from tests.builders import make_arrow_table, message, scoring, values, write_archive


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(queries.get_query_registry())
    assert all(line.endswith(".") for line in lines)


def test_run_applies_options_and_saves_result(spark, tmp_path):
    scored_reviews = [
        scoring(seq, score) for seq, score in enumerate([80, 80, 80, 70, 70])
    ]
    archive = write_archive(tmp_path / "archive", scored_reviews=scored_reviews)
    options = "--baseline-size 3 --window-size 2 --threshold-pct 10".split()
    main(["run", "drop_alerts", archive, "--save", str(tmp_path / "alerts"), *options])
    saved_df = spark.read.parquet(str(tmp_path / "alerts"))
    assert values(saved_df, "drop_percentage", "severity") == [(12.5, "LOW")]


def test_run_rejects_option_unsupported_by_query():
    with pytest.raises(SystemExit, match="total_reviews.*products"):
        main(["run", "total_reviews", "archive", "--product", "SKY"])


def test_hosted_scoring_requires_explicit_model():
    with pytest.raises(SystemExit, match="needs --model"):
        main(["run", "hosted_model_scoring", "archive"])


def test_consume_report_and_reset_end_to_end(spark, store, tmp_path, capsys):
    archive = write_archive(
        tmp_path / "archive", products=[{"product": "SKY", "title": "Sky"}]
    )
    bodies = ["sky is great fun", "sky has bugs", "names no product"]
    messages = [message(i, id=i, body=body) for i, body in enumerate(bodies)]
    topic_dir = tmp_path / "topic"
    topic_dir.mkdir()
    pq.write_table(
        make_arrow_table(schemas.REVIEW_MESSAGES, messages), topic_dir / "0.parquet"
    )
    consumer_args = [
        store.folder,
        *("--catalogue", f"{archive}/products.parquet"),
        *("--model", "plaudit.models.offline:SCORING_MODEL"),
        *("--summary-model", "plaudit.models.offline:SUMMARY_MODEL"),
        *("--baseline-size", "1", "--window-size", "1"),
    ]

    main(["consume", *consumer_args, "--folder", str(topic_dir), "--once"])
    main(["retry", *consumer_args, "--label", "nightly"])
    assert capsys.readouterr().out == "0 reviews scored\n"
    assert values(analysis.retry_queue(store), "review_id", "reason") == [
        (2, "rejected")
    ]
    assert "bugs" in store[PRODUCT_ALERTS].read().first().summary

    main(["replay", store.folder, "--catalogue", f"{archive}/products.parquet"])
    main(["compact", store.folder])
    main(["report", store.folder, "worst_reviews", "--product", "SKY", "--rows", "1"])
    assert "sky has bugs" in capsys.readouterr().out

    main(["refresh", store.folder])
    assert values(dashboards.read_report(store, "total_reviews")) == [(3,)]
    assert values(dashboards.read_report(store, "product_leaderboard"), "reviews") == [
        1,
        2,
    ]

    main(["init", store.folder, "--reset"])
    assert all(store[spec].read().isEmpty() for spec in RESULT_TABLES)
