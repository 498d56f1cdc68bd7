"""Product attribution based on phrases learned from past reviews.

The model is a table of rules, each mapping a phrase to a product with a reliability score. Training
and inference use joins, so there is no limit on the number of products or the vocabulary size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    isnotnull,
    lit,
    posexplode_outer,
    sequence,
    size,
    struct,
    substring_index,
    when,
)

from plaudit import schemas
from plaudit.functions.text import normalise_text, phrase_at, split_words, words
from plaudit.plans.shapes import (
    LOOKUP_BYTES,
    broadcast_if_small,
    repartition_by_text_size,
    estimate_source_bytes,
)
from plaudit.plans.shared_storage import materialised
from plaudit.schemas import DOUBLE, STRING

MAX_PHRASE_WORDS = 4
MIN_REVIEWS = 2
# A word can start a phrase if it closes this fraction of the gap between a product's prior and 1.
MIN_GAIN = 0.15
# Pseudo-count of negative examples added to every phrase, which discounts rare phrases.
RELIABILITY_SMOOTHING = 3

_RULE_SCHEMA = schemas.build_schema(
    first_word=STRING, phrase=STRING, predicted=STRING, reliability=DOUBLE
)


def train_attributor(reviews: DataFrame, path: str) -> None:
    """Learn phrase rules from each review's ``body`` and ``product``, and save them as Parquet.

    Only phrases that start with a product keyword are counted, which filters out nearly all
    phrases before the shuffle. Each review is in a single partition, where its phrases are
    deduplicated, so only the counts of the remaining phrases are shuffled.
    """
    texts = materialised(
        reviews.select("review_id", "product", normalise_text("body").alias("body"))
    )
    keywords = _find_product_keywords(texts.withColumn("words", split_words("body")))
    partitioned = repartition_by_text_size(texts.dropna(), "body", "review_id")
    tokenised = partitioned.withColumn("words", split_words("body"))
    phrases = (
        _extract_phrases(tokenised, keywords, ["review_id", "product"])
        .dropna()
        .distinct()
    )
    rule_cols = {
        "first_word": substring_index("phrase", " ", 1),
        "reliability": col("agreeing") / (col("reviews") + RELIABILITY_SMOOTHING),
    }
    _get_top_product(phrases, ["phrase"]).withColumns(rule_cols).select(
        *_RULE_SCHEMA.names
    ).write.parquet(path)


def predict_products(
    reviews: DataFrame, path: str, lookup_bytes: int = LOOKUP_BYTES
) -> DataFrame:
    """Replace ``body`` with ``predicted``: the product of its most reliable phrase, or null.

    About ``lookup_bytes`` of the most reliable rules are broadcast. These outrank all other rules,
    so only reviews that match none of them need a shuffle join with the remaining rules.
    """
    rules = reviews.sparkSession.read.schema(_RULE_SCHEMA).parquet(path)
    fraction = lookup_bytes / max(1, estimate_source_bytes(rules))
    cutoffs = (
        rules.approxQuantile("reliability", [1 - fraction], fraction / 10)
        if fraction < 1
        else []
    )
    if not cutoffs:
        return _match_best_rule(reviews, rules, broadcast=True)

    is_top_rule = col("reliability") > cutoffs[0]
    key_cols = reviews.drop("body").columns
    matched = _match_best_rule(reviews, rules.filter(is_top_rule), broadcast=True)
    matched = materialised(matched.filter(isnotnull("predicted")))
    unmatched = reviews.join(
        matched, [reviews[c].eqNullSafe(matched[c]) for c in key_cols], "left_anti"
    )
    return matched.unionByName(
        _match_best_rule(unmatched, rules.filter(~is_top_rule), broadcast=False)
    )


def _match_best_rule(
    reviews: DataFrame, rules: DataFrame, broadcast: bool
) -> DataFrame:
    key_cols = [name for name in reviews.columns if name != "body"]
    texts = reviews.withColumn("words", words("body"))
    phrases = _extract_phrases(texts, rules.select("first_word").distinct(), key_cols)
    matched = phrases.join(F.broadcast(rules) if broadcast else rules, "phrase", "left")
    best_product = F.max(struct("reliability", "predicted"))["predicted"]
    return matched.groupBy(*key_cols).agg(best_product.alias("predicted"))


def _find_product_keywords(texts: DataFrame) -> DataFrame:
    priors = texts.groupBy(col("product").alias("predicted")).agg(
        (count("*") / max(1, texts.count())).alias("usual")
    )
    occurrences = texts.select(
        "product", explode(array_distinct("words")).alias("first_word")
    )
    candidates = _get_top_product(occurrences, ["first_word"]).join(priors, "predicted")
    gain = col("agreeing") / col("reviews") - col("usual")
    return candidates.filter(gain >= MIN_GAIN * (1 - col("usual"))).select("first_word")


def _get_top_product(occurrences: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return each key's review count, most common product and review count for that product."""
    counts = occurrences.groupBy(*key_cols, "product").count()
    top_products = counts.groupBy(*key_cols).agg(
        F.sum("count").alias("reviews"),
        F.max("count").alias("agreeing"),
        F.max(struct("count", "product"))["product"].alias("predicted"),
    )
    return top_products.filter(col("agreeing") >= MIN_REVIEWS)


def _extract_phrases(
    texts: DataFrame, keywords: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Extract phrases that start with a keyword. A text with none keeps a null ``phrase`` row."""
    exploded_words = posexplode_outer("words").alias("start", "first_word")
    positions = texts.select(*key_cols, "words", exploded_words)
    windows = positions.withColumn(
        "words", F.slice("words", col("start") + 1, MAX_PHRASE_WORDS)
    )
    keyword_lookup = broadcast_if_small(keywords.withColumn("opens", lit(True)))
    candidates = windows.join(keyword_lookup, "first_word", "left")
    candidates = candidates.filter(col("opens") | (coalesce("start", lit(0)) == 0))
    lengths = when(col("opens"), sequence(lit(1), size("words")))
    return candidates.withColumn("length", explode_outer(lengths)).select(
        *key_cols, phrase_at("words", lit(0), col("length")).alias("phrase")
    )
