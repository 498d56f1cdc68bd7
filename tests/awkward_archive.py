"""Generate a seeded archive covering the edge cases that each input schema allows.

All data is synthetic, including the deliberately malformed messages and replies.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime

from plaudit.schemas import SENTIMENTS
from tests.builders import ABSENT, Row, at, envelope, payload, review, scoring, wrapped

PRODUCTS = [
    {
        "product": "SKY",
        "title": "Sky Racer",
        "spellings": ["skyracer", "SKY", None, "--"],
    },
    {"product": "SKY_2", "title": "Sky Racer 2", "spellings": ["sky", "Sky II"]},
    {"product": "ÉTÉ", "title": "L'Été", "spellings": None},
    {"product": "MINE", "title": "Deep Mine", "spellings": []},
    {"product": "UNSOLD", "title": "?!", "spellings": ["deep"]},
]
LEXICON = [
    {"term": term, "polarity": polarity}
    for term, polarity in [
        ("great", 4),
        ("GREAT", -1),
        ("awful", -5),
        ("awful", -5),
        ("dull", -2),
        ("bugs", -3),
        ("slow", -1),
        ("ужасно", -4),
        ("fun", 3),
        ("divine", 40),
        ("not good", -2),
        (None, 2),
        ("meh", None),
    ]
]
FRAGMENTS = (
    *(
        "Sky Racer",
        "sky-racer 2",
        "SKY ii",
        "l'été",
        "l'ete",
        "deep  mine",
        "deep",
        "meh",
        "42",
    ),
    *(
        "great",
        "Awful!",
        "dull",
        "bugs",
        "slow",
        "УЖАСНО",
        "fun",
        "divine",
        "not good",
        "ゲーム",
    ),
    *(
        '"quoted"',
        "back\\slash",
        "line\nbreak",
        "tab\t\r",
        "🎮",
        " ",
        "\x01",
        "x" * 130,
    ),
    *("{REVIEWS}", "{BODIES}", "{LAST_SUMMARY}", "$1 %s"),
)
MALFORMED_PAYLOADS = (None, "", " ", "null", "42", "[]", '"text"', '{"id":1', "{}")
INVALID_FIELDS = (
    *({"id": value} for value in ("7", 7.0, 2**63, None, ABSENT, [7], True)),
    *({"product": value} for value in ("sky", " SKY", 7, None, {"code": "SKY"})),
    *({"sentiment": value} for value in ("positive", "", ABSENT, False)),
    *({"body": value} for value in (None, 5, ["text"], ABSENT)),
    *(
        {"reviewerReputation": value}
        for value in (2**31, "high", 1.5, None, ABSENT, -(2**31))
    ),
    *({"verifiedPurchase": value} for value in ("true", 1, None, ABSENT)),
    *(
        {"timestamp": value}
        for value in (-1, 0, 253402300799999, 253402300800000, 2**62, "now")
    ),
    {"device": {"id": "nested"}},
)
MALFORMED_ENVELOPES = (
    *(None, "", "[]", '{"content":[', '{"content":[]}', '{"content":{"text":"[]"}}'),
    *map(
        wrapped, ("Sorry, I cannot.", '[{"id":1},{"id', "[] []", "[],1", "7", [], None)
    ),
    envelope([]) + " trailing",
)


def generate_tables(seed: int) -> dict[str, list[Row]]:
    rng = random.Random(seed)
    messages = _generate_messages(rng)
    plans = _generate_plans(rng)
    tables = {
        "products": list(PRODUCTS),
        "sentiment_lexicon": list(LEXICON),
        "review_messages": messages,
        "scoring_replies": _generate_scoring_replies(rng, messages),
        "reviews": _generate_reviews(rng),
        "scored_reviews": _generate_scored_reviews(rng),
        "summary_replies": _generate_summary_replies(rng),
        "alert_events": _generate_alert_events(rng),
        "dataset_plans": plans,
        "dataset_replies": _generate_dataset_replies(rng, plans),
        "retry_replies": _generate_scoring_replies(
            random.Random(f"retry {seed}"), messages
        ),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _random_product(rng: random.Random) -> str:
    return rng.choices(["SKY", "SKY_2", "ÉTÉ", "MINE"], [60, 25, 12, 3])[0]


def _random_body(rng: random.Random) -> str:
    return " ".join(rng.choices(FRAGMENTS, k=rng.choice([0, 1, 3, 6, 12])))


def _score(rng: random.Random, position: int) -> int:
    return rng.randint(1, 55) if position // 130 % 3 == 2 else rng.randint(35, 100)


def _maybe_edge_case(
    rng: random.Random, probability: float, edge_cases: tuple | list, default: object
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_messages(rng: random.Random) -> list[Row]:
    rows = []
    for i in range(1_000):
        fields = {
            "id": _maybe_edge_case(
                rng, 0.3, [5, 5, 5, -3, 2**63 - 1, rng.randrange(900)], 400 + i
            ),
            "product": _random_product(rng),
            "sentiment": rng.choice(SENTIMENTS),
            "body": _random_body(rng),
            "reviewerReputation": _maybe_edge_case(
                rng, 0.05, [-10, -14, 25], rng.randint(0, 10)
            ),
            "verifiedPurchase": rng.random() < 0.7,
            "timestamp": int(at(rng.uniform(-9e4, 9e4)).timestamp() * 1000),
        }
        text = payload(**fields | _maybe_edge_case(rng, 0.12, INVALID_FIELDS, {}))
        # Arrival times mostly increase with offset, with one skewed window and some out of order.
        arrival_second = _maybe_edge_case(
            rng, 0.01, [i / 3], 200.0 if 380 < i < 720 else i / 2
        )
        edge_payloads = [
            *MALFORMED_PAYLOADS,
            text + "x",
            text + text,
            text + ",1",
            text + "]",
            f"\n {text}\t",
        ]
        rows.append(
            {
                "msg_offset": i * 7 - 100,
                "received_at": at(arrival_second),
                "payload": _maybe_edge_case(rng, 0.06, edge_payloads, text),
                "fields": fields,
                "window": int(arrival_second // 30 * 30),
            }
        )
    return rows


def _generate_scoring_replies(rng: random.Random, messages: list[Row]) -> list[Row]:
    edge_fields = [
        *({"id": value} for value in (None, "5", 99_999, 401)),
        *({"product": value} for value in (None, "NOPE", 3, "MINE")),
        *({"sentimentScore": value} for value in (0, 101, None, 50.0, 2**31)),
    ]
    windows = sorted({row["window"] for row in messages})
    rows = []
    for window in [*windows[:3], *windows[4:], windows[1], windows[6], 9_000]:
        entries = []
        for position, row in enumerate(messages):
            if row["window"] == window and rng.random() < 0.93:
                fields = row["fields"]
                entry = {"id": fields["id"], "product": fields["product"]}
                entry["sentimentScore"] = _score(rng, position)
                entry |= _maybe_edge_case(rng, 0.1, edge_fields, {})
                entries.append(
                    _maybe_edge_case(rng, 0.02, [None, 7, [entry], {}], entry)
                )
        valid_envelope = envelope([] if window == windows[2] else entries)
        envelopes = [*rng.sample(MALFORMED_ENVELOPES, 2), valid_envelope]
        for text in envelopes[: 2 if window == windows[5] else 3]:
            timestamps = {
                "window_start": at(window),
                "replied_at": at(window + rng.randint(-5, 60)),
            }
            rows.append({"call_id": len(rows) * 3, **timestamps, "envelope": text})
    return rows


def _generate_reviews(rng: random.Random) -> list[Row]:
    edge_times = [datetime(1969, 12, 31, 23, 59, 59, 999_500, UTC), at(0)]
    return [
        review(
            review_id,
            _maybe_edge_case(
                rng, 0.004, ["long 🎮 " * 9_000 + "sky racer 2"], _random_body(rng)
            ),
            product=_maybe_edge_case(
                rng, 0.02, ["sky", "O'BRIEN", "😀", "￮"], _random_product(rng)
            ),
            sentiment=_maybe_edge_case(
                rng, 0.05, ["positive", "MIXED"], rng.choice(SENTIMENTS)
            ),
            reviewer_reputation=_maybe_edge_case(
                rng, 0.05, [-10, -14, 25], rng.randint(0, 4)
            ),
            verified_purchase=rng.random() < 0.7,
            reviewed_at=_maybe_edge_case(rng, 0.1, edge_times, at(rng.uniform(0, 9e5))),
        )
        for review_id in [*range(-5, 700), 2**63 - 1]
    ]


def _generate_scored_reviews(rng: random.Random) -> list[Row]:
    rows, scored_second = [], 0.0
    for i in range(1_100):
        scored_second += rng.choices(
            [0, 1, 9.999999, 10, 5_000, 200_000], [70, 20, 3, 3, 2, 0.4]
        )[0]
        edge_times = [1_000, 1_000, -2e9, scored_second + 50]
        reviewed_second = _maybe_edge_case(
            rng, 0.3, edge_times, scored_second - rng.uniform(0, 900)
        )
        row = scoring(
            i * 11 - 500,
            _maybe_edge_case(rng, 0.02, [0, -7, 150], _score(rng, i)),
            _maybe_edge_case(rng, 0.05, [0.0, -0.6, 5.25], rng.randint(50, 300) / 100),
            review_id=_maybe_edge_case(rng, 0.3, [7, 7, rng.randrange(800)], i),
            product=_random_product(rng),
            body=_maybe_edge_case(
                rng, 0.2, ["dull and slow", "Dull and slow"], _random_body(rng)
            ),
            reviewed_at=at(reviewed_second),
            scored_at=at(scored_second),
        )
        null_overrides = [{"product": None}, {"body": None}, {"reviewed_at": None}]
        rows.append(row | _maybe_edge_case(rng, 0.04, null_overrides, {}))
    for row in rng.sample(rows, 12):
        row["reviewed_at"] = at(scored_second + 3_000)
    for product, score, weight in [("WEIGHTLESS", 50, 0.0), ("ZERO", 0, 1.0)]:
        first_seq = 20_000 + len(rows)
        rows += [
            scoring(
                first_seq + n,
                score - n // 70,
                weight,
                product=product,
                scored_at=at(scored_second),
            )
            for n in range(80)
        ]
    return rows


def _generate_summary_replies(rng: random.Random) -> list[Row]:
    rows = []
    for reply_id in range(120):
        edge_envelopes = [
            *MALFORMED_ENVELOPES,
            *map(envelope, 3 * ({}, {"summary": ""}, {"summary": 5}, [])),
        ]
        row = {
            "reply_id": reply_id,
            "product": _random_product(rng),
            "request_no": rng.randint(0, 25),
        }
        valid_envelope = envelope({"summary": f"{reply_id} {_random_body(rng)}"})
        row["envelope"] = _maybe_edge_case(rng, 0.4, edge_envelopes, valid_envelope)
        rows += [row] * rng.choice([1, 1, 2])
    return rows


def _generate_alert_events(rng: random.Random) -> list[Row]:
    rows = []
    for event_seq in range(-3, 90):
        row = {
            "event_seq": event_seq,
            "product": _maybe_edge_case(
                rng, 0.3, [f"GAME_{event_seq}"], _random_product(rng)
            ),
            "previous_average": _maybe_edge_case(
                rng, 0.3, [64.05, 1.15], rng.randint(1, 9999) / 100
            ),
            "current_average": _maybe_edge_case(
                rng, 0.3, [-0.25, 0.0], rng.randint(1, 9999) / 100
            ),
            "drop_percentage": rng.choice(
                [39.95, 39.96, 40.0, 50.0, 19.99, 20.05, 12345678.25]
            ),
            "severity": rng.choice(["CRITICAL", "HIGH", "MEDIUM"]),
            "summary": _random_body(rng),
            "alerted_at": at(rng.randint(0, 20)),
        }
        rows += [row] * rng.choice([1, 1, 2])
    return rows


def _generate_plans(rng: random.Random) -> list[Row]:
    def generate_mix() -> Row | None:
        edge_percentages = [None, -20, 150, 0]
        percentages = {
            f"{label.lower()}_pct": _maybe_edge_case(
                rng, 0.1, edge_percentages, rng.choice([5, 25, 50])
            )
            for label in SENTIMENTS
        }
        product = _maybe_edge_case(rng, 0.06, [None, "NOPE"], _random_product(rng))
        return _maybe_edge_case(rng, 0.02, [None], {"product": product, **percentages})

    return [
        {
            "plan_id": plan_id,
            "stage": rng.choice(["BASELINE", "SENTIMENT_DROP"]),
            "review_count": _maybe_edge_case(
                rng, 0.25, [None, -4, 0, 1, 450], rng.randint(2, 60)
            ),
            "mixes": _maybe_edge_case(
                rng, 0.1, [None, []], [generate_mix() for _ in range(rng.randint(1, 4))]
            ),
        }
        for plan_id in range(-2, 50)
    ]


def _generate_dataset_replies(rng: random.Random, plans: list[Row]) -> list[Row]:
    edge_fields = [
        {"id": "1"},
        {"id": None},
        {"body": None},
        {"body": 3},
        {"product": "NOPE"},
    ]
    edge_fields += [{"sentiment": "neutral"}, {"sentiment": None}]

    def generate_entry() -> object:
        labels = {"product": _random_product(rng), "sentiment": rng.choice(SENTIMENTS)}
        base_entry = {"id": rng.randint(-1, 40), **labels, "body": _random_body(rng)}
        entry = base_entry | _maybe_edge_case(rng, 0.2, edge_fields, {})
        return _maybe_edge_case(rng, 0.03, [None, json.dumps(base_entry)], entry)

    return [
        {
            "reply_id": reply_id,
            "plan_id": rng.choice([*(plan["plan_id"] for plan in plans), 999]),
            "envelope": _maybe_edge_case(
                rng,
                0.3,
                MALFORMED_ENVELOPES,
                envelope([generate_entry() for _ in range(rng.randrange(40))]),
            ),
        }
        for reply_id in range(90)
    ]
