"""Tests for the quality rules, their isolation forest and the convolutional classifier."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from plaudit.llm.byte_network import CHUNK_BYTES, ByteNetwork, split_into_chunks
from plaudit.llm.isolation_forest import IsolationForest
from plaudit.llm.quality_classifier import (
    QualityTrainingConfig,
    score_quality,
    train_quality_network,
)
from plaudit.llm.quality_rules import apply_quality_rules
from tests.llm.corpora import (
    collect_by_id,
    documents,
    labels,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)


def junk(seed, words):
    """Generate synthetic prose corrupted in one of three ways."""
    return prose(seed, words).replace(" ", [" | ", "$$$ ", "### "][seed % 3])


def make_mixed_quality_corpus(spark):
    """Return 400 documents, every tenth one corrupted, and labels for the first 300."""
    texts = [
        (prose if seed % 10 else junk)(seed, 40 + seed % 70) for seed in range(400)
    ]
    label_rows = [(seed, int(seed % 10 > 0)) for seed in range(300)] + [
        (None, 1),
        (1, None),
        (2, 0),
    ]
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    return docs, with_conflicting_columns(labels(spark, "quality", label_rows))


def test_isolation_forest_scores_outliers_above_inliers():
    inliers = np.random.default_rng(1).normal(size=(1_000, 3))
    forest = IsolationForest.fit(inliers, trees=100, tree_points=256, seed=1)
    centre_score, outlier_score = forest.anomaly(np.array([[0.0, 0, 0], [5, -5, 5]]))
    assert (
        centre_score < 0.45
        and outlier_score > 0.65
        and outlier_score > forest.anomaly(inliers).max()
    )


@pytest.mark.together
def test_threshold_is_tuned_on_labels(spark):
    docs, labels_df = make_mixed_quality_corpus(spark)
    results = collect_by_id(apply_quality_rules(docs, labels_df))
    dropped_ids = {doc_id for doc_id, row in results.items() if not row.kept}
    assert {doc_id for doc_id in dropped_ids if doc_id < 300} == set(range(0, 300, 10))
    assert dropped_ids >= set(range(300, 400, 10)) and len(dropped_ids) <= 42
    all_positive_df = labels(spark, "quality", [(seed, 1) for seed in range(300)])
    assert apply_quality_rules(docs, all_positive_df).filter("NOT kept").isEmpty()


@pytest.mark.together
def test_rules_evaluate_every_edge_case_row_without_labels(spark):
    docs = make_edge_case_documents(spark)
    results = apply_quality_rules(docs, labels(spark, "quality", [])).collect()
    assert len(results) == docs.count()
    assert all(row.kept != row.base_failed == (row.n_words < 20) for row in results)
    assert max(row.n_words for row in results) == 60_000


@given(st.integers(0, 5 * CHUNK_BYTES))
def test_every_byte_ngram_appears_in_a_chunk(length):
    text = np.random.default_rng(length).bytes(length)
    chunks = [chunk.tobytes() for chunk in split_into_chunks(text)]
    assert all(
        any(text[i : i + 8] in chunk for chunk in chunks) for i in range(length + 1)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    targets = np.array([1, 0, 1])
    network = ByteNetwork(
        *(rng.normal(layer, 0.1) for layer in ByteNetwork.untrained(1))
    )
    texts = [
        split_into_chunks(text.encode())
        for text in (prose(1, 150), "ab" * 500, "short")
    ]

    def loss(model):
        return -np.log(np.abs(1 - targets - model.probabilities(texts))).mean()

    for name, gradient in network.gradients(texts, targets)._asdict().items():
        layer, step = getattr(network, name), rng.normal(0, 1e-7, gradient.shape)
        loss_delta = loss(network._replace(**{name: layer + step})) - loss(network)
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-3)


@pytest.mark.together
def test_network_detects_low_quality_text_without_truncation(spark):
    docs, labels_df = make_mixed_quality_corpus(spark)
    network = train_quality_network(
        docs, labels_df, QualityTrainingConfig(max_documents=250, steps=150)
    )
    held_out = collect_by_id(score_quality(docs.filter("doc_id >= 300"), network))
    assert {doc_id for doc_id, row in held_out.items() if row.score < 0.3} == set(
        range(300, 400, 10)
    )

    long_texts = [prose(1, 20_000), prose(1, 20_000) + junk(2, 40_000)]
    actual = collect_by_id(
        score_quality(documents(spark, enumerate(long_texts)), network)
    )
    assert actual[0].score > 0.7 and actual[1].score < 0.3
    edge_case_docs = make_edge_case_documents(spark)
    assert (
        score_quality(edge_case_docs, network).filter("score BETWEEN 0 AND 1").count()
        == edge_case_docs.count()
    )


@pytest.mark.together
def test_network_returns_neutral_scores_without_labels(spark):
    docs = make_edge_case_documents(spark)
    network = train_quality_network(docs, labels(spark, "quality", []))
    assert {row.score for row in score_quality(docs, network).collect()} == {0.5}
