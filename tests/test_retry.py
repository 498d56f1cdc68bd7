"""Tests for retrying reviews that the model failed to score on the first attempt."""

import dataclasses
import json

import pytest

from plaudit import schemas
from plaudit.jobs import analysis
from plaudit.jobs.consumer import Consumer
from plaudit.models import offline
from plaudit.models.inference import Model
from plaudit.queries import scoring_sql
from plaudit.queries.consumer import rescore_unscored
from plaudit.sources.store import PRODUCT_RANKING, REVIEW_ANALYSIS
from tests.builders import catalogue, make_df, message, make_scoring_reply, values
from tests.comparison import assert_same_rows, run_sql


@pytest.mark.together
def test_retry_ranks_unscored_reviews_once_and_skips_superseded_versions(spark, store):
    def score_reviews(request):
        reviews = json.loads(request.prompt.rpartition("\n")[2])
        prediction = {"product": "SKY", "sentimentScore": 10}
        return offline.envelope(
            [{"id": review["id"], **prediction} for review in reviews]
        )

    messages = [
        message(1, id=1, body="lost"),
        message(2, id=2, body="draft"),
        message(3, second=30, id=2, body="edited"),
    ]
    consumer = Consumer(store, catalogue(spark, "SKY"))
    consumer.backfill(
        make_df(spark, schemas.REVIEW_MESSAGES, messages),
        make_df(
            spark, schemas.SCORING_REPLIES, [make_scoring_reply(1, 30, (2, "SKY", 90))]
        ),
    )
    with pytest.raises(ValueError, match="needs a model"):
        consumer.retry("retry")

    for _ in range(2):
        dataclasses.replace(consumer, model=Model(lambda: score_reviews)).retry("retry")
        analysis_df = store[REVIEW_ANALYSIS].read().orderBy("review_id")
        assert values(analysis_df, "body", "sentiment_score") == [
            ("lost", 10),
            ("edited", 90),
        ]
        assert values(store[PRODUCT_RANKING].read().orderBy("seq"), "sum_score") == [
            90,
            100,
        ]
        assert values(analysis.retry_queue(store), "body") == ["draft"]


@pytest.mark.together
def test_recorded_retry_uses_first_valid_entry_per_requested_review(spark, store):
    def make_replies_df(*rows):
        return make_df(spark, schemas.SCORING_REPLIES, rows)

    messages = [
        message(1, id=1, body="lost"),
        message(2, id=2, body="draft"),
        message(3, second=30, id=2, body="edited"),
    ]
    consumer = Consumer(store, catalogue(spark, "SKY"))
    raw_df = make_df(spark, schemas.REVIEW_MESSAGES, messages)
    consumer.backfill(
        raw_df, make_replies_df(make_scoring_reply(1, 30, (2, "SKY", 90)))
    )
    retry_replies = make_replies_df(
        make_scoring_reply(1, 0, (1, "SKY", 101), (2, "SKY", 5), (1, "SKY", 20)),
        make_scoring_reply(2, 0, (1, "SKY", 30)),
        make_scoring_reply(3, 30, (2, "SKY", 7)),
    )

    for _ in range(2):
        scored_df = consumer.retry("retry", retry_replies)
        assert values(scored_df, "body", "sentiment_score") == [("lost", 20)]
        assert values(store[PRODUCT_RANKING].read().orderBy("seq"), "sum_score") == [
            90,
            110,
        ]
        assert values(analysis.retry_queue(store), "body", "reason") == [
            ("draft", "no_reply")
        ]
    rejected_df = store[analysis.REJECTED_ENTRIES].read().orderBy("call_id", "entry_no")
    assert values(rejected_df, "reason") == [
        "bad_score",
        "unknown_id",
        "repeated",
        "unknown_id",
    ]


@pytest.mark.together
def test_rescore_reports_outcome_for_every_unscored_review(spark, sample, store):
    outcomes = rescore_unscored(spark, sample, store.folder)
    unscored = run_sql(sample, scoring_sql.UNSCORED_REVIEWS).drop_columns("body")
    assert_same_rows(outcomes.drop("rescored"), unscored)

    rescored_ids = outcomes.filter("rescored").select("review_id")
    assert rescored_ids.count() > unscored.num_rows / 4
    log = store[analysis.SCORED_LOG]
    assert_same_rows(rescored_ids, log.read_load(log.last_label()).select("review_id"))
