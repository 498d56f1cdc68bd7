import json
from collections import defaultdict
from itertools import batched

from plaudit import schemas
from plaudit.jobs.analysis import UNREADABLE_REPLIES
from plaudit.operators import dictionary
from plaudit.queries import scoring
from plaudit.queries.common_sql import DECODED_CTE, build_query
from plaudit.settings import Batching
from tests.builders import (
    at,
    collect_dicts,
    make_df,
    message,
    review,
    make_scoring_reply,
    values,
    wrapped,
    write_archive,
)
from tests.comparison import run_sql


def test_requests_contain_each_valid_message_once_in_order(spark, awkward, small_tasks):
    reviews_by_window = defaultdict(list)
    for row in run_sql(
        awkward, build_query(DECODED_CTE, "FROM valid ORDER BY msg_offset")
    ).to_pylist():
        reviews_by_window[row["window_start"]].append(
            {"id": row["review_id"], "body": row["body"]}
        )
    expected = {
        (window_start, request_no): list(batch)
        for window_start, reviews in reviews_by_window.items()
        for request_no, batch in enumerate(batched(reviews, 40), 1)
    }

    batching = Batching(reviews_per_request=40)
    requests = collect_dicts(
        scoring.scoring_payload(spark, awkward, batching, "Rate: {REVIEWS}.")
    )
    assert len(requests) == len(expected)
    for request in requests:
        reviews = expected[request["window_start"], request["request_no"]]
        assert json.loads(request["payload"]) == reviews
        assert request["review_ids"] == [review["id"] for review in reviews]
        assert request["prompt"] == f"Rate: {request['payload']}."


def test_scores_join_to_first_matching_review_in_same_window(spark, tmp_path):
    archive = write_archive(
        tmp_path,
        products=[{"product": code, "title": code} for code in ("SKY", "MINE")],
        review_messages=[
            message(1, second=0, id=1),
            message(2, second=1, id=2, body="first"),
            message(3, second=29, id=2, body="second", verifiedPurchase=False),
            message(4, second=2, id=3),
            message(5, second=30, id=4),
        ],
        scoring_replies=[
            make_scoring_reply(1, 0, (2, "MINE", 90), (3, "SKY", 101), (4, "SKY", 50))
        ],
    )
    enriched_df = scoring.enrich_scores(spark, archive).orderBy("entry_no")
    assert values(enriched_df, "product", "body", "weight", "status") == [
        ("MINE", "first", 2.25, "accepted"),
        ("SKY", "sky is great", 2.25, "bad_score"),
        ("SKY", None, 1.0, "unknown_id"),
    ]
    unscored_df = scoring.unscored_reviews(spark, archive).orderBy("review_id")
    assert values(unscored_df, "review_id", "reason") == [
        (1, "omitted"),
        (3, "rejected"),
        (4, "no_reply"),
    ]


def test_unreadable_replies_are_quarantined_with_a_reason(spark, store, tmp_path):
    # Synthetic malformed replies.
    envelopes = [None, '{"content":[]}', wrapped('[{"id":1'), wrapped("[]")]
    replies = [
        make_scoring_reply(n, 0) | {"envelope": text}
        for n, text in enumerate(envelopes)
    ]
    archive = write_archive(tmp_path / "archive", scoring_replies=replies)
    assert scoring.parse_replies(spark, archive, store.folder).isEmpty()
    quarantined_df = store[UNREADABLE_REPLIES].read().orderBy("call_id")
    assert values(quarantined_df, "reason") == [
        "failed_call",
        "bad_envelope",
        "bad_text",
    ]
    assert values(quarantined_df, "window_start")[0] == at(0)


def test_lexicon_scores_round_half_up_and_stay_in_range(spark):
    terms = [("good", 1), ("okay", 0), ("vile", -5), ("Vile", 2)]
    rows = [{"term": term, "polarity": polarity} for term, polarity in terms]
    lexicon_df = make_df(spark, schemas.SENTIMENT_LEXICON, rows)
    bodies = ["", "GOOD, okay okay okay", "vile", "not good"]
    reviews_df = make_df(
        spark, schemas.REVIEWS, [review(n, body) for n, body in enumerate(bodies)]
    )
    scores_df = dictionary.score_with_lexicon(reviews_df, lexicon_df).orderBy(
        "review_id"
    )
    assert values(scores_df, "hits", "sentiment_score") == [
        (0, 50),
        (4, 53),
        (1, 1),
        (1, 60),
    ]


def test_attribution_prefers_earliest_then_longest_match_in_full_text(spark):
    products = [
        {"product": "B", "title": "Sky Racer", "spellings": ["sr"]},
        {"product": "A", "title": "Sky Racer 2", "spellings": ["SR"]},
        {"product": "C", "title": "Été"},
    ]
    long_body = "blah " * 9_000 + "sky racer"
    bodies = ["sky-racer 2!", "été or Sky Racer 2", "sr", "ete skyracer", long_body]
    reviews_df = make_df(
        spark, schemas.REVIEWS, [review(n, body) for n, body in enumerate(bodies)]
    )
    attributed_df = dictionary.attribute_by_name(
        reviews_df, make_df(spark, schemas.PRODUCTS, products)
    )
    assert values(attributed_df.orderBy("review_id"), "product") == [
        "A",
        "C",
        "A",
        None,
        "B",
    ]
