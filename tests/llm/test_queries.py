"""Tests for the corpus queries against reference SQL, held-out labels and an empty corpus."""

from functools import partial

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from plaudit.llm import queries, queries_sql
from plaudit.llm.corpus import load
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, write_corpus

parametrize_sql_queries = pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(queries.exact_dedup, queries_sql.EXACT_DEDUP, id="exact_dedup"),
        pytest.param(queries.near_dedup, queries_sql.NEAR_DEDUP, id="near_dedup"),
        pytest.param(
            queries.quality_rules, queries_sql.FIXED_QUALITY_RULES, id="quality_rules"
        ),
    ],
)


def check(spark, folder, query, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'"
        )
        expected = pa.table(connection.sql(sql))
    assert_same_rows(query(spark, folder).select(expected.column_names), expected)


@parametrize_sql_queries
def test_matches_sql_on_realistic_documents(spark, sample, side_by_side, query, sql):
    side_by_side(partial(check, spark, sample))


@parametrize_sql_queries
def test_matches_sql_on_edge_case_documents(spark, tmp_path, side_by_side, query, sql):
    line, text = prose(1, 8), prose(2, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        "One  two",
        "école",
        "ÉCOLE",
        "a " * 9,
    ]
    texts += [
        text,
        text.upper(),
        f"{text} end",
        f"{line}\n \n{text}\n \n{line}\n{line}\r",
    ]
    side_by_side(
        partial(check, spark, write_corpus(tmp_path, list(enumerate(texts, -3))))
    )


@pytest.mark.parametrize(
    ("query", "table", "truth", "prediction", "least"),
    [
        (queries.language_id, "documents", "lang", "lang_pred", 0.98),
        (queries.toxicity, "labels", "toxic", "predicted", 0.85),
        (queries.quality_classifier, "labels", "quality", "predicted", 0.85),
    ],
)
def test_held_out_balanced_accuracy_meets_minimum(
    spark, sample, side_by_side, query, table, truth, prediction, least
):
    def balanced_accuracy(query, table, truth, prediction, least):
        scored_df = query(spark, sample).filter("score BETWEEN 0 AND 1")
        assert scored_df.count() == load(spark, sample, "documents").count()
        labelled_df = scored_df.filter("held_out").join(
            load(spark, sample, table), "doc_id"
        )
        is_correct = (col(truth) == col(prediction)).cast("int")
        recall_df = labelled_df.groupBy(truth).agg(avg(is_correct).alias("recall"))
        return recall_df.agg(avg("recall")).first()[0]

    assert side_by_side(balanced_accuracy) >= least


def test_isolation_forest_has_high_agreement_with_labels(spark, sample):
    result_df = queries.quality_rules(spark, sample).filter("NOT base_failed")
    labelled_df = result_df.join(load(spark, sample, "labels"), "doc_id")
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1


@pytest.mark.parametrize(
    "query",
    [
        queries.near_dedup,
        queries.language_id,
        queries.toxicity,
        queries.packing,
        queries.exact_dedup,
        queries.suffix_dedup,
        queries.quality_classifier,
        queries.piece_encoding,
        queries.quality_rules,
    ],
)
def test_empty_corpus_returns_no_rows(spark, tmp_path, side_by_side, query):
    folder = write_corpus(tmp_path, [])
    assert side_by_side(lambda query: query(spark, folder).collect()) == []
