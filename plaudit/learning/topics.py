"""Topic clustering of reviews using spherical k-means on bag-of-words vectors.

Each distinct word has an IDF weight. A vector is one row holding the indices of its common words.
Tasks compare it with a local copy of the centroids' common-word components, so an iteration
shuffles only sums. Rare words are joined in from a table with one row per occurrence, so the
vocabulary can be any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    isnotnull,
    lit,
    log,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from plaudit.functions.text import words
from plaudit.plans.shapes import broadcast_lookup_if_small, limit_arrow_batch_size
from plaudit.plans.shared_storage import materialised

MAX_COMMON_WORDS = 200_000

# ``slots`` holds indices into the common words. ``square`` is the sum of their squared weights.
_ENCODED_SCHEMA = "vector BIGINT, slots ARRAY<INT>, square DOUBLE, rare ARRAY<STRING>"
_ASSIGNMENT_SCHEMA = (
    "vector BIGINT, copies BIGINT, slots ARRAY<INT>, has_rare BOOLEAN, length DOUBLE, "
    "topic INT, nearest INT"
)


class _Vocabulary(NamedTuple):
    """Common words with their slots, their weights by slot, and the occurrences of rare words."""

    common: DataFrame
    weights: np.ndarray
    rare_uses: DataFrame


class Topics(NamedTuple):
    assignments: DataFrame
    descriptions: DataFrame


def find_topics(
    reviews: DataFrame,
    count: int = 12,
    num_keywords: int = 10,
    iterations: int = 30,
    tolerance: float = 0.03,
    seed: int = 0,
    common_words: int = MAX_COMMON_WORDS,
) -> Topics:
    """Replace each review's ``body`` with a ``topic`` from 1 to ``count``, and describe the topics.

    Words are weighted by IDF, ``ln(reviews / reviews containing the word)``. A review has no topic
    if its vector is zero: it is blank or contains only words found in every review. Iteration stops
    once the fraction of reviews closer to another topic's centroid is at most ``tolerance``.
    ``common_words`` limits the vocabulary copied to each task and does not affect the result.
    """
    passthrough_cols = [name for name in reviews.columns if name != "body"]
    texts = reviews.select(
        *passthrough_cols, sort_array(array_distinct(words("body"))).alias("words")
    )
    texts = materialised(texts.withColumn("vector", xxhash64("words", lit(seed))))
    num_reviews = texts.count()
    occurrences = texts.select(explode("words").alias("word"))
    doc_freqs = materialised(
        occurrences.groupBy("word").agg(F.count("*").alias("used"))
    )
    weights = doc_freqs.select("word", log(num_reviews / col("used")).alias("weight"))
    vectors, vocabulary = _build_vectors(texts, weights, common_words)

    topics = _reassign_topics(
        _with_nearest_topic(_init_centroids(vectors, count), vocabulary, count)
    )
    for _ in range(iterations):
        with_nearest = _with_nearest_topic(topics, vocabulary, count)
        if _compute_reassigned_fraction(with_nearest) <= tolerance:
            break
        topics = _reassign_topics(with_nearest)
    assigned = texts.join(
        broadcast_lookup_if_small(topics.select("vector", "topic")), "vector", "left"
    )
    descriptions = _describe_topics(
        topics, vocabulary, doc_freqs, num_reviews, num_keywords
    )
    return Topics(assigned.select(*passthrough_cols, "topic"), descriptions)


def _build_vectors(
    texts: DataFrame, weights: DataFrame, common_words: int
) -> tuple[DataFrame, _Vocabulary]:
    """Return the distinct non-zero vectors, with ``copies`` and ``length``, and the vocabulary."""
    limit_arrow_batch_size(texts.sparkSession)
    slot = row_number().over(Window.orderBy("weight", "word")) - 1
    most_frequent = weights.orderBy("weight", "word").limit(common_words)
    common = materialised(most_frequent.withColumn("slot", slot))
    common_table = common.toArrow().sort_by("slot")
    slot_words = common_table["word"].combine_chunks()
    slot_weights = common_table["weight"].to_numpy()

    encoded = texts.select("vector", "words").mapInArrow(
        partial(_encode_batches, slot_words, slot_weights), _ENCODED_SCHEMA
    )
    distinct = encoded.groupBy(*encoded.columns).agg(F.count("*").alias("copies"))
    distinct = materialised(distinct.withColumn("has_rare", size("rare") > 0))
    rare_uses = distinct.select("vector", explode("rare").alias("word"))
    rare_uses = materialised(rare_uses.join(broadcast_lookup_if_small(weights), "word"))

    rare_squared_norms = rare_uses.groupBy("vector").agg(
        F.sum(col("weight") ** 2).alias("rest")
    )
    norm = sqrt(col("square") + zeroifnull("rest")).alias("length")
    vectors = _join_rare_word_stats(distinct, rare_squared_norms).select(
        "vector", "copies", "slots", "has_rare", norm
    )
    vectors = materialised(vectors.filter(col("length") > 0))
    return vectors, _Vocabulary(common, slot_weights, rare_uses)


def _encode_batches(
    common: pa.Array, weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch["words"].flatten()
        row_ids = pc.list_parent_indices(batch["words"]).to_numpy()
        slots = pc.index_in(tokens, common).fill_null(-1).to_numpy()
        is_common = slots >= 0
        is_rare = slots < 0
        rows = np.arange(len(batch) + 1)
        squared_norms = np.bincount(
            row_ids[is_common], weights[slots[is_common]] ** 2, len(batch)
        )
        columns = {
            "vector": batch["vector"],
            "slots": pa.ListArray.from_arrays(
                row_ids[is_common].searchsorted(rows), slots[is_common]
            ),
            "square": squared_norms.astype(float),
            "rare": pa.ListArray.from_arrays(
                row_ids[is_rare].searchsorted(rows), tokens.filter(is_rare)
            ),
        }
        yield pa.record_batch(columns)


def _join_rare_word_stats(vectors: DataFrame, stats: DataFrame) -> DataFrame:
    """Left join rare-word statistics. Vectors without rare words bypass the shuffle."""
    joined = vectors.filter("has_rare").join(stats, "vector", "left")
    return vectors.filter(~col("has_rare")).unionByName(
        joined, allowMissingColumns=True
    )


def _init_centroids(vectors: DataFrame, count: int) -> DataFrame:
    """Assign one vector to each ``topic``. Ids are seeded hashes, so the lowest are random."""
    sampled = vectors.select("vector").orderBy("vector").limit(count)
    seeds = sampled.withColumn("topic", row_number().over(Window.orderBy("vector")))
    return vectors.join(broadcast(materialised(seeds)), "vector", "left")


def _explode_topic_members(
    topics: DataFrame, vocabulary: _Vocabulary
) -> tuple[DataFrame, DataFrame]:
    """Explode the assigned vectors into one DataFrame by common ``slot`` and one by rare word."""
    members = topics.filter(isnotnull("topic"))
    rare = members.filter("has_rare").join(vocabulary.rare_uses, "vector")
    return members.withColumn("slot", explode("slots")), rare


def _with_nearest_topic(
    topics: DataFrame, vocabulary: _Vocabulary, count: int
) -> DataFrame:
    """Add each vector's ``nearest`` topic, by cosine similarity to the topic centroids."""
    (common, rare), scale = _explode_topic_members(topics, vocabulary), col(
        "copies"
    ) / col("length")
    sums = common.groupBy("topic", "slot").agg(F.sum(scale)).toArrow()
    topic_ids, slots, scale_sums = (column.to_numpy() for column in sums.columns)
    centroids = np.zeros((count, len(vocabulary.weights)))
    centroids[topic_ids - 1, slots] = scale_sums * vocabulary.weights[slots]

    centroid_weight = F.sum(scale * col("weight")).alias("mass")
    rare_centroids = materialised(rare.groupBy("topic", "word").agg(centroid_weight))
    squared_norms = (centroids**2).sum(axis=1)
    for topic_id, squared_norm in (
        rare_centroids.groupBy("topic").agg(F.sum(col("mass") ** 2)).collect()
    ):
        squared_norms[topic_id - 1] += squared_norm

    product = col("weight") * col("mass")
    topic_products = (
        when(col("topic") == i + 1, product).otherwise(0.0) for i in range(count)
    )
    by_vector = vocabulary.rare_uses.join(
        broadcast_lookup_if_small(rare_centroids), "word"
    ).groupBy("vector")
    vectors = _join_rare_word_stats(
        topics, by_vector.agg(array(*map(F.sum, topic_products)).alias("products"))
    )
    lengths = np.sqrt(np.where(squared_norms > 0, squared_norms, 1))
    find_nearest = partial(
        _find_nearest_centroids, centroids * vocabulary.weights, lengths
    )
    return materialised(vectors.mapInArrow(find_nearest, _ASSIGNMENT_SCHEMA))


def _find_nearest_centroids(
    word_products: np.ndarray, lengths: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = batch["slots"].flatten().to_numpy()
        rare_products = batch["products"]
        row_ids = pc.list_parent_indices(batch["slots"]).to_numpy()
        dot_products = np.zeros((len(batch), len(lengths)))
        dot_products[np.array(rare_products.is_valid())] = (
            rare_products.flatten().to_numpy().reshape(-1, len(lengths))
        )
        for i, slot_products in enumerate(word_products):
            dot_products[:, i] += np.bincount(row_ids, slot_products[slots], len(batch))
        # Initially a vector may share no words with any centroid, so fall back to its hash.
        fallback = batch["vector"].to_numpy() % len(lengths)
        nearest = (
            np.where(
                dot_products.any(axis=1),
                (dot_products / lengths).argmax(axis=1),
                fallback,
            )
            + 1
        )
        yield batch.drop_columns("products").append_column(
            "nearest", pa.array(nearest, pa.int32())
        )


def _reassign_topics(with_nearest: DataFrame) -> DataFrame:
    return with_nearest.drop("topic").withColumnRenamed("nearest", "topic")


def _compute_reassigned_fraction(with_nearest: DataFrame) -> float:
    num_reassigned = F.sum(when(col("topic") != col("nearest"), col("copies")))
    return with_nearest.agg(num_reassigned / F.sum("copies")).first()[0] or 0.0


def _describe_topics(
    topics: DataFrame,
    vocabulary: _Vocabulary,
    doc_freqs: DataFrame,
    num_reviews: int,
    num_keywords: int,
) -> DataFrame:
    """Return each topic's size and keywords: words that are frequent in it and rare elsewhere."""
    sizes = topics.groupBy("topic").agg(F.sum("copies").alias("reviews"))
    (common, rare), doc_count = _explode_topic_members(topics, vocabulary), F.sum(
        "copies"
    ).alias("count")
    common_counts = (
        common.groupBy("topic", "slot").agg(doc_count).join(vocabulary.common, "slot")
    )
    counts = common_counts.select("topic", "word", "count").union(
        rare.groupBy("topic", "word").agg(doc_count)
    )
    topic_freq = col("count") / col("reviews")
    scored = counts.join(broadcast(sizes), "topic").join(doc_freqs, "word")
    scored = scored.withColumn(
        "telling", topic_freq * log(topic_freq * num_reviews / col("used"))
    )
    rank = row_number().over(
        Window.partitionBy("topic").orderBy(desc("telling"), "word")
    )
    top_words = scored.withColumn("place", rank).filter(col("place") <= num_keywords)
    ranked_words = sort_array(collect_list(struct("place", "word")))["word"]
    return top_words.groupBy("topic", "reviews").agg(
        ranked_words.alias("telling_words")
    )
