import json

from pyspark.sql.functions import explode, lit

from plaudit import schemas
from plaudit.operators import messages, scoring
from plaudit.settings import Credibility
from plaudit.sources import topics
from tests.builders import (
    ABSENT,
    START,
    at,
    catalogue,
    make_df,
    message,
    payload,
    review,
    values,
)
from tests.comparison import assert_same_rows


def decode_payloads(spark, payloads):
    rows = [message(offset) | {"payload": text} for offset, text in enumerate(payloads)]
    raw_df = make_df(spark, schemas.REVIEW_MESSAGES, rows)
    return messages.decode(raw_df, catalogue(spark, "SKY")).orderBy("msg_offset")


def test_decode_reports_first_matching_rejection_reason(spark):
    # Synthetic corrupt messages.
    cases = [
        (payload(), None),
        (payload(body="", extra={"id": "x"}), None),
        (payload()[:-1], "malformed"),
        (None, "malformed"),
        (payload(id="1", body=ABSENT), "malformed"),
        (payload(timestamp=-1), "malformed"),
        (payload(body=None, product="sky"), "missing_field"),
        (payload(product="sky", sentiment="GOOD"), "unknown_product"),
        (payload(sentiment="Positive"), "unknown_sentiment"),
    ]
    payloads, reasons = zip(*cases)
    assert values(decode_payloads(spark, payloads), "reason") == list(reasons)


def test_missing_credibility_fields_use_defaults(spark):
    decoded_df = decode_payloads(
        spark, [payload(reviewerReputation=ABSENT, verifiedPurchase=None)]
    )
    columns = "reviewer_reputation", "verified_purchase", "reviewed_at"
    assert values(decoded_df, *columns) == [(0, False, START)]


def test_published_messages_decode_to_the_same_reviews(spark, tmp_path):
    bodies = ["", 'say "hi" \\', "two\r\nlines ", "\x1f🎮", "﻿mark"]
    reviews = make_df(
        spark,
        schemas.REVIEWS,
        [
            review(2**62 + n, body, reviewed_at=at(0.123))
            for n, body in enumerate(bodies)
        ],
    )
    published_df = topics.publish_to_folder(
        messages.encode(reviews), str(tmp_path), "all"
    )
    round_trip = messages.filter_valid(
        decode_payloads(spark, values(published_df, "message"))
    )
    assert_same_rows(round_trip.select(*schemas.REVIEWS.names), reviews)


def test_wire_format_is_compact_json_with_minimal_escaping(spark):
    encoded = messages.encode(make_df(spark, schemas.REVIEWS, [review(1, 'é/"\n\x1f')]))
    assert values(encoded, "message") == [
        '{"id":1,"product":"SKY","sentiment":"NEUTRAL","body":"é/\\"\\n\\u001F",'
        '"reviewerReputation":5,"verifiedPurchase":true,"timestamp":1740787200000}'
    ]


def test_kafka_records_get_unique_offsets_in_arrival_order_across_partitions(spark):
    records = spark.sql(
        """SELECT partition, offset, value, timestamp_millis(millis) AS timestamp
        FROM VALUES (0, 900L, X'61', 1), (1, 5L, X'FF', 2), (0, 901L, NULL, 2), (1, 6L, X'62', 2)
            AS kafka(partition, offset, value, millis)"""
    )
    messages_df = topics.assign_arrival_offsets(
        topics.messages_from_kafka(records)
    ).orderBy("msg_offset")
    assert messages_df.columns == schemas.REVIEW_MESSAGES.names
    assert values(messages_df, "payload") == ["a", None, "�", "b"]
    assert len(set(values(messages_df, "msg_offset"))) == 4


def test_duplicate_json_keys_drop_no_entries_with_default_session_conf(spark):
    # Synthetic reply with duplicate JSON keys.
    text = json.dumps('[{"id":1},{"id":2,"x":1,"x":2}]')
    reply = {
        "call_id": 1,
        "envelope": f'{{"content":[{{"text":{text}}},{{"a":1,"a":2}}]}}',
    }
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    replies = make_df(spark, schemas.SCORING_REPLIES, [reply])
    assert values(scoring.entries(scoring.unwrap(replies)), "review_id") == [1, 2]


def test_credibility_weight_depends_on_verification_and_reputation(spark):
    df = spark.range(1).select(
        explode(lit([0, 1, 7, 10, -10])).alias("reviewer_reputation")
    )

    def compute_weights(verified, credibility=Credibility()):
        input_df = df.withColumn("verified_purchase", lit(verified))
        return values(
            input_df.select(scoring.credibility_weight(credibility).alias("w")), "w"
        )

    assert compute_weights(True) == [1.5, 1.65, 2.55, 3.0, 0.0]
    assert compute_weights(False) == [0.5, 0.55, 0.85, 1.0, 0.0]
    custom_credibility = Credibility(unverified_factor=2, reputation_step=1)
    assert compute_weights(False, custom_credibility) == [2, 4, 16, 22, -18]
