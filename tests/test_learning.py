import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr, spark_partition_id

from plaudit import schemas
from plaudit.learning.attribution import predict_products, train_attributor
from plaudit.learning.topics import find_topics
from plaudit.operators.audits import filter_negative_reviews
from plaudit.plans.shapes import TASK_TEXT_BYTES_CONF
from plaudit.queries import learning
from plaudit.queries.inputs import load_analysis
from plaudit.sources.archive import load
from tests.builders import (
    collect_dicts,
    make_df,
    review,
    scoring,
    session_conf,
    collect_stage_metrics,
    values,
    write_archive,
)


def held_out_mean(predictions_df, expression):
    return (
        predictions_df.filter("held_out")
        .agg(avg(expr(expression).cast("double")))
        .first()[0]
    )


@pytest.mark.together
def test_sentiment_label_accuracy_on_held_out_reviews(spark, sample):
    predictions_df = learning.learned_sentiment_label(spark, sample)
    reviews_df = load(spark, sample, "reviews")
    assert (
        predictions_df.filter("confidence BETWEEN 0 AND 1").count()
        == reviews_df.count()
    )
    assert held_out_mean(predictions_df, "predicted = sentiment") >= 0.85


@pytest.mark.together
def test_sentiment_score_beats_mean_baseline_on_held_out_reviews(spark, sample):
    predictions_df = learning.learned_sentiment_score(spark, sample)
    assert (
        predictions_df.filter("predicted_score BETWEEN 1 AND 100").count()
        == predictions_df.count()
    )
    labelled_df = predictions_df.filter("sentiment_score BETWEEN 1 AND 100")
    train_mean = (
        labelled_df.filter("NOT held_out").agg(avg("sentiment_score")).first()[0]
    )
    mae = held_out_mean(labelled_df, "abs(predicted_score - sentiment_score)")
    assert mae <= 0.6 * held_out_mean(
        labelled_df, f"abs({train_mean} - sentiment_score)"
    )


@pytest.mark.together
def test_product_attribution_accuracy_on_held_out_reviews(spark, sample):
    predictions_df = learning.learned_product_attribution(spark, sample)
    assert predictions_df.count() == load(spark, sample, "reviews").count()
    assert held_out_mean(predictions_df, "predicted <=> product") >= 0.7


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (learning.learned_sentiment_label, "predicted"),
        (learning.learned_sentiment_score, "predicted_score"),
        (learning.learned_product_attribution, "predicted"),
    ],
)
@pytest.mark.together
def test_predictions_depend_only_on_text_and_training_rows(
    spark, tmp_path, query, column
):
    examples = [
        ("sky is fun", "SKY", "POSITIVE", 90),
        ("mine is dull", "MINE", "NEGATIVE", 10),
    ]
    examples.append(("", "SKY", "MIXED", 500))

    def predict_with_label_shift(shift):
        reviews, scored_reviews = [], []
        for n in range(60):
            body = examples[n % 3][0]
            _, product, label, score = examples[(n + shift * (n % 5 == 0)) % 3]
            reviews.append(review(n, body, product=product, sentiment=label))
            scored_reviews.append(scoring(n, score, body=body))
        archive = write_archive(
            tmp_path / str(shift), reviews=reviews, scored_reviews=scored_reviews
        )
        return values(query(spark, archive).orderBy("review_id"), column)

    baseline = predict_with_label_shift(shift=0)
    assert baseline == predict_with_label_shift(shift=1) == baseline[:3] * 20
    assert baseline[0] != baseline[1]


@pytest.mark.parametrize(
    "query", [learning.learned_sentiment_label, learning.learned_sentiment_score]
)
def test_feature_partitions_respect_task_text_limit(spark, tmp_path, query):
    body = "sky is fun " * 100
    reviews = [review(n, body) for n in range(100)]
    scored_reviews = [scoring(n, 80, body=body) for n in range(100)]
    archive = write_archive(tmp_path, reviews=reviews, scored_reviews=scored_reviews)
    with session_conf(spark, {TASK_TEXT_BYTES_CONF: str(10 * len(body))}):
        partition_counts_df = (
            query(spark, archive).groupBy(spark_partition_id()).count()
        )
    partition_sizes = values(partition_counts_df, "count")
    assert sum(partition_sizes) == 100 and max(partition_sizes) <= 10


@pytest.mark.together
def test_topics_are_cohesive_under_exact_idf_weights(spark, sample, store):
    topics_df = learning.complaint_topics(spark, sample, store.folder)
    bodies_df = filter_negative_reviews(load_analysis(spark, sample)).select(
        "review_id", "body"
    )
    rows = collect_dicts(topics_df.join(bodies_df, "review_id"))
    docs = [
        {word.lower() for word in re.findall(r"[^\W_]+", row["body"])} for row in rows
    ]
    doc_freq = Counter(word for doc in docs for word in doc)
    word_index = {word: i for i, word in enumerate(doc_freq)}
    vectors = np.zeros((len(rows), len(word_index)), dtype=np.float32)
    for vector, doc in zip(vectors, docs):
        for word in doc:
            vector[word_index[word]] = math.log(len(rows) / doc_freq[word])

    norms = np.linalg.norm(vectors, axis=1)
    assert [row["topic"] is None for row in rows] == (norms == 0).tolist()
    vectors = vectors[norms > 0] / norms[norms > 0, None]
    assigned = np.array([row["topic"] for row in rows if row["topic"]])
    topic_ids = np.unique(assigned)
    centroids = np.stack(
        [vectors[assigned == topic].mean(axis=0) for topic in topic_ids]
    )
    nearest = topic_ids[
        (vectors @ centroids.T / np.linalg.norm(centroids, axis=1)).argmax(axis=1)
    ]
    assert len(topic_ids) >= 8 and set(topic_ids) <= set(range(1, 13))
    assert (nearest == assigned).mean() >= 0.9

    topic_summaries = collect_dicts(store[learning.COMPLAINT_TOPICS].read())
    assert {row["topic"]: row["reviews"] for row in topic_summaries} == Counter(
        assigned.tolist()
    )
    assert all(len(row["telling_words"]) == 10 for row in topic_summaries)


@pytest.mark.together
def test_topics_are_cohesive_with_large_vocabulary(spark):
    # Synthetic documents with a few topic-specific tokens and many rare ones.
    rng = np.random.default_rng(1)
    docs = [
        np.unique(
            [*(n % 12 * 30 + rng.integers(30, size=8)), *rng.integers(10**6, size=200)]
        )
        for n in range(2_000)
    ]
    rows = [review(n, " ".join(map(str, doc))) for n, doc in enumerate(docs)]
    assignments_df = find_topics(make_df(spark, schemas.REVIEWS, rows)).assignments
    assigned = np.array(values(assignments_df.orderBy("review_id"), "topic")) - 1

    doc_freq = np.bincount(np.concatenate(docs))
    idf = np.log(len(docs) / np.maximum(doc_freq, 1))
    centroids = np.zeros((12, len(doc_freq)))
    for topic, doc in zip(assigned, docs):
        centroids[topic, doc] += idf[doc] / np.linalg.norm(idf[doc])
    norms = np.linalg.norm(centroids, axis=1)
    nearest = [np.argmax(centroids[:, doc] @ idf[doc] / norms) for doc in docs]
    assert np.count_nonzero(doc_freq) > 300_000 and len(set(assigned)) == 12
    assert (nearest == assigned).mean() >= 0.9


def make_topic_reviews(spark, num_reviews, num_words):
    # Synthetic tokens; adjacent topics share half of their vocabulary.
    rng = np.random.default_rng(2)
    docs = [
        n % 4 * num_words + rng.choice(2 * num_words, num_words, False)
        for n in range(num_reviews)
    ]
    rows = [
        review(n, " ".join(map(str, doc)), product=f"P{n % 4}")
        for n, doc in enumerate(docs)
    ]
    return (
        make_df(spark, schemas.REVIEWS, rows)
        .select("review_id", "product", "body")
        .coalesce(1)
    )


def test_training_avoids_per_phrase_shuffle_and_deduplicates_reviews(spark, tmp_path):
    bodies = {
        "SKY": "sky racer gold, sky racer gold",
        "MINE": "deep mine two, deep mine two",
    }
    rows = [
        review(n, bodies[product], product=product)
        for n, product in enumerate([*bodies] * 500)
    ]
    reviews_df = make_df(spark, schemas.REVIEWS, rows + rows[:10])
    path = str(tmp_path / "rules")
    stages = collect_stage_metrics(spark, lambda: train_attributor(reviews_df, path))
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2 * len(rows)
    assert values(spark.read.parquet(path), "reliability") == [500 / 503] * 24


@pytest.mark.together
def test_product_predictions_unchanged_when_rules_exceed_broadcast_limit(
    spark, tmp_path
):
    reviews_df = make_topic_reviews(spark, 300, 6)
    path = str(tmp_path / "rules")
    train_attributor(reviews_df, path)
    bodies = [None, "", *(f"{n} {n + step}" for n in range(31) for step in (1, 7))]
    rows = [review(n, body, product=None) for n, body in enumerate(bodies)]
    unseen_df = make_df(spark, schemas.REVIEWS, rows + rows[:9])
    expected = values(predict_products(unseen_df, path).orderBy("review_id"))
    assert (
        values(predict_products(unseen_df, path, 600).orderBy("review_id")) == expected
    )


def test_find_topics_avoids_shuffling_each_common_word_occurrence(spark):
    reviews_df = make_topic_reviews(spark, 1_000, 50)
    stages = collect_stage_metrics(spark, lambda: find_topics(reviews_df, iterations=1))
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1_000 * 50 / 4


@pytest.mark.together
def test_topics_are_independent_of_common_word_limit(spark):
    def collect_topic_results(common_words):
        reviews_df = make_topic_reviews(spark, 200, 12)
        topics = find_topics(
            reviews_df, count=4, iterations=1, common_words=common_words
        )
        return [sorted(values(df)) for df in topics]

    assert collect_topic_results(30) == collect_topic_results(1_000)


@pytest.mark.together
def test_review_with_only_zero_idf_words_has_no_topic(spark):
    bodies = ["the game", "The game lags", "game, the: LAGS", "the game crashes"]
    reviews_df = make_df(
        spark, schemas.REVIEWS, [review(n, body) for n, body in enumerate(bodies)]
    )
    assignments_df = find_topics(reviews_df).assignments.orderBy("review_id")
    zero_idf_topic, lag_topic, lag_variant_topic, crash_topic = values(
        assignments_df, "topic"
    )
    assert zero_idf_topic is None and lag_topic == lag_variant_topic != crash_topic


@pytest.mark.parametrize(
    "query",
    [
        learning.learned_sentiment_label,
        learning.learned_sentiment_score,
        learning.learned_product_attribution,
        learning.complaint_topics,
    ],
)
@pytest.mark.together
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty).isEmpty()
