import numpy as np
import pytest
from pyspark.sql.functions import lit

from plaudit.llm.language_id import (
    LanguageTrainingConfig,
    identify_languages,
    train_language_model,
)
from plaudit.llm.linear_svm import fit_svm
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)

# Synthetic languages with real language codes. Languages in one family share most syllables.
SYLLABLES = {
    "da": "en er et sk hed lig øj",
    "no": "en er et sk het lig øy",
    "sv": "en er et sk het lig ä",
    "es": "la de os que ción ñ",
    "pt": "la de os que ção nh",
    "zz": "東 京 の 山",
}


@pytest.fixture(scope="module")
def taught(spark):
    rows = [
        (code, prose(seed, 30, SYLLABLES[code]))
        for code in SYLLABLES
        for seed in range(40)
    ]
    rows += [("es", prose(seed, 30, SYLLABLES["es"])) for seed in range(500)]
    rows += [(None, "no language"), ("xx", "123"), ("xx", None)]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    training_df = spark.createDataFrame(
        rows_with_ids, "doc_id BIGINT, lang STRING, text STRING"
    )
    return with_conflicting_columns(training_df).withColumns(
        dict.fromkeys(["count", "place"], lit(0))
    )


@pytest.fixture(scope="module")
def model(taught):
    return train_language_model(
        taught, LanguageTrainingConfig(documents_per_language=60)
    )


def test_svm_finds_maximum_margin_hyperplane():
    points = [[2, 1], [2, -1], [5, 4], [-2, 1], [-2, -1]]
    rows = [(np.arange(2), np.array(point, np.float32)) for point in points]
    assert fit_svm(rows, [1, 1, 1, -1, -1], 2, cost=100) == pytest.approx(
        [0.5, 0], abs=0.06
    )


def test_trains_one_vs_one_classifiers_between_and_within_families(model):
    shapes = {
        family: (clf.entrants, len(clf.weights))
        for family, clf in model.languages.items()
    }
    assert shapes == {
        "germanic": (["da", "no", "sv"], 3),
        "romance": (["es", "pt"], 1),
        "other": (["zz"], 0),
    }
    assert len(model.families.weights) == 3


def test_distinguishes_related_languages_using_full_text(spark, model):
    expected = [*SYLLABLES] * 20
    texts = [
        prose(1_000 + seed, 40, SYLLABLES[code]) for seed, code in enumerate(expected)
    ]
    texts.append(
        f"{prose(1, 3_000, SYLLABLES['es'])} {prose(2, 30_000, SYLLABLES['sv'])}".upper()
    )
    predictions = sorted(
        identify_languages(documents(spark, enumerate(texts)), model).collect()
    )
    assert [row.lang_pred for row in predictions] == [*expected, "sv"]
    assert all(0.5 < row.score <= 1 for row in predictions)


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs_df = make_edge_case_documents(spark)
    predictions = identify_languages(docs_df, model).collect()
    assert len(predictions) == docs_df.count()
    assert sorted(
        (row.doc_id, row.score) for row in predictions if row.lang_pred not in SYLLABLES
    ) == [(doc_id, 0.0) for doc_id in (0, 1, 2, 4)]


def test_training_accepts_zero_or_one_language_and_enforces_max_languages(
    spark, taught
):
    docs_df = documents(spark, [(1, "word")])
    for predicate, expected in [
        ("lang = 'pt'", ("pt", 1.0)),
        ("lang = 'xx'", ("und", 0.0)),
    ]:
        predictions = collect_by_id(
            identify_languages(docs_df, train_language_model(taught.filter(predicate)))
        )
        assert predictions[1][1:] == expected
    with pytest.raises(ValueError, match="max_languages"):
        train_language_model(taught, LanguageTrainingConfig(max_languages=3))
