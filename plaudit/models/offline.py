"""Deterministic stubs of a hosted model, for running the inference jobs offline.

They parse the default prompts and return the real reply format, so all code around the model call
is exercised. Their answers come from keywords and templates and are no substitute for a model's.
"""

from __future__ import annotations

import json
import random
import re
import unicodedata
from collections import Counter
from typing import Any

from plaudit.models.inference import Model, Request
from plaudit.settings import CallLimits

_POSITIVE_WORDS = frozenset(
    "brilliant excellent fun good gorgeous great love polished satisfying superb".split()
)
_NEGATIVE_WORDS = frozenset(
    "awful bland broken bugs clunky crashes dull frustrating greedy refund".split()
)

_ASPECTS = (
    "story",
    "combat",
    "soundtrack",
    "matchmaking",
    "level design",
    "tutorial",
    "endgame",
)
_OPINIONS = {
    "POSITIVE": ("is superb", "kept me up all night", "feels polished", "is great fun"),
    "NEUTRAL": (
        "is about average",
        "does the job",
        "has its ups and downs",
        "is nothing new",
    ),
    "NEGATIVE": (
        "gets dull",
        "feels clunky",
        "could be much better",
        "is bland for the price",
    ),
}
_REVIEW_TEMPLATES = (
    "{title}: the {aspect} {opinion}.",
    "ok so {title}... the {aspect} {opinion} lol",
    "I can't stop thinking about {title}! The {aspect} {opinion}!",
    "After thirty hours with {title}, my conclusion is that the {aspect} {opinion}.",
    "My flatmate plays {title} and says the {aspect} {opinion}.",
)


def envelope(answer: Any) -> str:
    return json.dumps({"content": [{"type": "text", "text": json.dumps(answer)}]})


async def flaky_length(request: Request) -> str:
    """Return the prompt length, with simulated failures for testing retry settings.

    Lengths divisible by 97 always fail; lengths divisible by 7 fail on the first attempt.
    """
    length = len(request.prompt)
    if length % 97 == 0 or (length % 7 == 0 and request.attempt == 1):
        raise ConnectionError("simulated outage")
    return envelope({"length": length})


async def keyword_scores(request: Request) -> str:
    """Score reviews by keyword. The stub has no catalogue, so it returns the body as the product.

    Reviews with no tokens are skipped, mimicking a real model's occasional omissions.
    """
    answers = []
    for review in _parse_payload(request):
        if words := _tokenize(review["body"]):
            pos_hits = len(_POSITIVE_WORDS.intersection(words))
            neg_hits = len(_NEGATIVE_WORDS.intersection(words))
            score = 50 + 49 * (pos_hits - neg_hits) // (pos_hits + neg_hits + 1)
            answers.append(
                {"id": review["id"], "product": review["body"], "sentimentScore": score}
            )
    return envelope(answers)


async def keyword_summary(request: Request) -> str:
    """List the top negative keywords by review count, and those new since the previous summary."""
    previous_words = set(
        _tokenize(re.search(r"<earlier_summary>(.*?)</", request.prompt, re.S)[1])
    )
    tokenized_reviews = map(_tokenize, _parse_payload(request))
    keyword_counts = Counter(
        word
        for words in tokenized_reviews
        for word in _NEGATIVE_WORDS.intersection(words)
    )
    top_words = sorted(keyword_counts, key=lambda word: (-keyword_counts[word], word))[
        :3
    ]
    new_words = [word for word in top_words if word not in previous_words]
    complaint = (
        f"Complaints centre on: {', '.join(top_words)}."
        if top_words
        else "No complaint stands out."
    )
    change = (
        f"New since the last summary: {', '.join(new_words)}."
        if new_words
        else "Nothing new has come up."
    )
    return envelope({"summary": f"{complaint} {change}"})


async def template_reviews(request: Request) -> str:
    """Generate each requested review from a small set of sentence templates."""
    reviews = []
    for range_spec in _parse_payload(request):
        for text_id in range(range_spec["first_id"], range_spec["last_id"] + 1):
            choose = random.Random(
                f"{range_spec['product']} {range_spec['last_id']} {text_id}"
            ).choice
            title = choose((str, str.lower, str.upper))(range_spec["title"])
            opinion = choose(_OPINIONS[range_spec["sentiment"]])
            body = choose(_REVIEW_TEMPLATES).format(
                title=title, aspect=choose(_ASPECTS), opinion=opinion
            )
            if "cause" in range_spec:
                body += f" I blame {range_spec['cause']}."
            labels = {
                "product": range_spec["product"],
                "sentiment": range_spec["sentiment"],
            }
            reviews.append({"id": text_id, **labels, "body": body})
    return envelope(reviews)


def _parse_payload(request: Request) -> Any:
    return json.loads(request.prompt.rpartition("\n")[2])


def _tokenize(text: str) -> list[str]:
    ascii_text = unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode()
    return re.findall(r"[a-z0-9]+", ascii_text.lower())


_NO_BACKOFF = CallLimits(backoff_seconds=0.0)

FLAKY_MODEL = Model(lambda: flaky_length, _NO_BACKOFF)
SCORING_MODEL = Model(lambda: keyword_scores, _NO_BACKOFF)
SUMMARY_MODEL = Model(lambda: keyword_summary, _NO_BACKOFF)
WRITING_MODEL = Model(
    lambda: template_reviews, CallLimits(max_tokens=20_000, backoff_seconds=0.0)
)
