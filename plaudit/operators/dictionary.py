"""Dictionary-based scoring and product attribution from curated word lists, without a model.

Both jobs join a review's words to a lookup table and aggregate immediately. The lookup table is
broadcast when it is small enough, so only one narrow row per review is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    floor,
    get,
    isnotnull,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    size,
    struct,
    try_divide,
    when,
)

from plaudit.functions.text import phrase_at, words
from plaudit.operators.messages import flag_catalogued
from plaudit.operators.scoring import clamp_score
from plaudit.plans.shapes import broadcast_lookup_if_small, spread

NEUTRAL_SCORE = 50
SCORE_PER_POLARITY = 10


def score_with_lexicon(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score each review by the mean polarity of its words that are in the lexicon (``hits``).

    Duplicate terms use their lowest polarity. A review without hits is neutral.
    """
    polarities = lexicon.dropna().groupBy(lower("term").alias("word"))
    polarities = polarities.agg(F.min("polarity").alias("polarity"))
    body_words = spread(reviews.select("review_id", "body")).select(
        "review_id", explode_outer(words("body")).alias("word")
    )
    polarity_totals = (
        body_words.join(broadcast_lookup_if_small(polarities), "word", "left")
        .groupBy("review_id")
        .agg(count("polarity").alias("hits"), F.sum("polarity").alias("polarity"))
    )
    score_offset = floor(try_divide(col("polarity") * SCORE_PER_POLARITY, "hits") + 0.5)
    score = clamp_score(NEUTRAL_SCORE + coalesce(score_offset, lit(0)))
    return polarity_totals.select("review_id", "hits", score.alias("sentiment_score"))


def attribute_by_name(reviews: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Find the first product mentioned in each review, by title or alternative spelling.

    The longest match at a position is used, so a sequel takes precedence over its original. A name
    shared by several products resolves to the smallest code. ``product`` is null if nothing matches.
    """
    names = _product_names(catalogue, _titles_and_spellings())
    return _find_first_mention(
        spread(reviews.select("review_id", "body")), "review_id", names
    )


def resolve_products(entries: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Resolve the model's free-text ``product`` in each entry to a catalogue code.

    The catalogue is never sent to the model, so it can be any size. Exact codes are kept. Otherwise
    the first code, title or spelling in the answer is used, ignoring case and punctuation.
    Unmatched answers are left unchanged.
    """
    flagged = flag_catalogued(entries, catalogue)
    unresolved_name = when(~col("catalogued"), col("product")).alias("body")
    answers = flagged.select(struct(*entries.columns).alias("entry"), unresolved_name)
    names = _product_names(
        catalogue, array("product"), array("title"), col("spellings")
    )
    resolved = col("entry").withField("product", coalesce("product", "entry.product"))
    return (
        _find_first_mention(answers, "entry", names)
        .select(resolved.alias("entry"))
        .select("entry.*")
    )


def _find_first_mention(texts: DataFrame, key: str, names: DataFrame) -> DataFrame:
    """Return the first ``product`` mentioned in ``body`` and its ``matched_name`` for each key."""
    max_name_length = names.agg(F.max("length")).first()[0] or 1
    # Deduplicate so each word is checked once per name length, not once per name starting with it.
    prefix_lookup = names.select("first_word", "length").distinct()

    word_positions = texts.withColumn("words", words("body")).select(
        key, "words", posexplode_outer("words").alias("start", "first_word")
    )
    lookahead = word_positions.withColumn(
        "words", F.slice("words", col("start") + 1, max_name_length)
    )
    candidates = lookahead.join(
        broadcast_lookup_if_small(prefix_lookup), "first_word", "left"
    ).select(
        key, "start", "length", phrase_at("words", lit(0), col("length")).alias("name")
    )
    matches = candidates.join(
        broadcast_lookup_if_small(names.select("name", "product")), "name", "left"
    )
    # Always keep the first word's row so that unmatched texts still appear in the output.
    filtered = matches.filter(isnotnull("product") | (coalesce("start", lit(0)) == 0))
    sort_key = struct("start", (-col("length")).alias("shortness"), "product", "name")
    best_matches = filtered.groupBy(key).agg(
        F.min(when(isnotnull("product"), sort_key)).alias("best")
    )
    return best_matches.select(
        key, "best.product", col("best.name").alias("matched_name")
    )


def _titles_and_spellings() -> Column:
    return array_append(coalesce("spellings", array()), col("title"))


def _product_names(catalogue: DataFrame, *name_arrays: Column) -> DataFrame:
    """Build a name-to-product lookup, breaking ties by earliest array and then smallest code."""
    ranked = catalogue.select(
        "product", posexplode(array(*name_arrays)).alias("rank", "spellings")
    )
    spellings = ranked.select("product", "rank", explode("spellings").alias("spelling"))
    return (
        spellings.withColumn("words", words("spelling"))
        .filter(size("words") > 0)
        .groupBy(
            array_join("words", " ").alias("name"),
            get("words", 0).alias("first_word"),
            size("words").alias("length"),
        )
        .agg(F.min(struct("rank", "product"))["product"].alias("product"))
    )
