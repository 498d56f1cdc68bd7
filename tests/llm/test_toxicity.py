import numpy as np
import pyarrow as pa
import pytest

from plaudit.llm.boosting import (
    BoostedTrees,
    BoostingConfig,
    CalibratedTrees,
    IsotonicRegression,
)
from plaudit.llm.toxicity import FEATURES, score_toxicity, train_toxicity_model
from tests.llm.corpora import (
    documents,
    labels,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)


def make_toxic_text(seed, word):
    """Generate synthetic prose containing the given made-up insult."""
    return f"{prose(seed, 20)} {word} {prose(-seed, 20)} {word}, {prose(seed + 7, seed % 90)}"


@pytest.fixture(scope="module")
def model(spark):
    toxic_texts = [
        make_toxic_text(seed, f"grozt{prose(seed, 1)}") for seed in range(60)
    ]
    texts = [
        *toxic_texts,
        *(prose(seed, 40 + seed % 90) for seed in range(100, 400)),
        None,
    ]
    label_rows = [
        (doc_id, int(text in toxic_texts)) for doc_id, text in enumerate(texts)
    ]
    label_rows += [(0, 0), (1, 1), (2, None), (None, 1), (9_999, 1)]
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    return train_toxicity_model(
        docs, with_conflicting_columns(labels(spark, "toxic", label_rows))
    )


def scores(spark, model, texts):
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model).orderBy(
        "doc_id"
    )
    return [row.score for row in scored_df.collect()]


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(1).random((2_000, 3))
    targets = ((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)).astype(int)
    trees = BoostedTrees.fit(features[:1_500], targets[:1_500], BoostingConfig())
    assert ((trees.margins(features[1_500:]) > 0) == targets[1_500:]).mean() > 0.97


def test_isotonic_calibration_pools_violators_and_ties():
    calibrator = IsotonicRegression.fit(
        np.array([1.0, 2, 3, 4, 4, 6]), np.array([0, 1, 0, 1, 0, 1])
    )
    assert calibrator.at(np.array([0, 1, 2, 4, 5, 9])).tolist() == [
        0,
        0,
        0.5,
        0.5,
        0.75,
        1,
    ]


def test_calibrated_scores_approximate_true_probabilities():
    rng = np.random.default_rng(2)
    features = rng.random((8_000, 2))
    targets = (rng.random(8_000) < features[:, 0]).astype(int)
    predicted = CalibratedTrees.fit(features, targets, BoostingConfig()).probabilities(
        features
    )
    assert np.abs(predicted - features[:, 0]).mean() < 0.04


def test_detects_variants_and_obfuscations_of_learned_stem(spark, model):
    words = ["groztish", "GROZTS!!", "gr0ztka", "g.r.o.z.t", '"Grozt"']
    assert (
        min(scores(spark, model, [make_toxic_text(500, word) for word in words])) >= 0.7
    )
    assert (
        max(scores(spark, model, [prose(seed, 80) for seed in range(500, 560)])) < 0.3
    )


def test_features_cover_full_text_without_crossing_document_boundaries(model):
    texts = [
        f"{prose(1, 50_000)} you",
        "idiot",
        "You big 1diot!",
        "you a b c d e idiot",
        "",
    ]
    features = dict(zip(FEATURES, model.signals.measure(pa.array(texts)).T.tolist()))
    assert features["listed_hits"] == [0, 1, 1, 1, 0]
    assert features["second_person_rate"][0] == 1 / 50_002
    assert features["second_person_proximity"] == [0, 0, 0.5, 0, 0]
    assert features["obfuscation_rate"] == [0, 0, 1 / 4, 0, 0]
    assert features["capital_rate"][2] == features["exclamation_rate"][2] == 1 / 15


def test_edge_case_documents_are_not_toxic(spark, model):
    docs = make_edge_case_documents(spark)
    assert (
        score_toxicity(docs, model).filter("score BETWEEN 0 AND 0.3").count()
        == docs.count()
    )


@pytest.mark.parametrize("marks", [[], [(100, 0), (101, 0)]])
def test_scores_are_zero_without_toxic_training_examples(spark, marks):
    trained_model = train_toxicity_model(
        make_edge_case_documents(spark), labels(spark, "toxic", marks)
    )
    assert scores(spark, trained_model, ["you idiot", None]) == [0, 0]
