"""Compare each query that has a SQL equivalent with DuckDB on realistic, edge-case and empty input."""

from functools import partial
from importlib import import_module
from importlib.util import find_spec

import pyarrow as pa
import pytest

from plaudit import queries
from tests.builders import session_conf
from tests.comparison import assert_same_rows, run_sql

SORTED_REPORTS = {
    "product_health",
    "product_leaderboard",
    "sentiment_breakdown",
    "alert_log",
    "alert_before_after",
    "drop_ranking",
    "raw_scores",
    "weighted_score_trend",
    "rolling_average",
    "weighted_vs_unweighted",
    "highest_weight_reviews",
    "lowest_weight_reviews",
    "best_reviews",
    "worst_reviews",
    "review_feed",
}
INEXACT_COLUMNS = {
    "credibility_profile": ["mean_gap"],
    "consensus_credibility": ["learned_weight"],
}


def discover_sql_queries():
    for name, query in queries.get_query_registry().items():
        if find_spec(sql_module_name := f"{query.__module__}_sql"):
            if sql := getattr(import_module(sql_module_name), name.upper(), None):
                yield pytest.param(query, sql, id=name)


parametrize_sql_queries = pytest.mark.parametrize(
    ("query", "sql"), list(discover_sql_queries())
)


def check(spark, folder, query, sql):
    name = query.__name__
    expected = run_sql(folder, sql)
    ordered = name in SORTED_REPORTS
    inexact_columns = INEXACT_COLUMNS.get(name, ())
    assert_same_rows(query(spark, folder), expected, ordered, inexact_columns)
    return expected.num_rows


@parametrize_sql_queries
def test_matches_sql_on_realistic_data(spark, sample, side_by_side, query, sql):
    assert side_by_side(partial(check, spark, sample)) > 0


@parametrize_sql_queries
def test_matches_sql_on_edge_case_data_with_small_tasks(
    spark, awkward, small_tasks, side_by_side, query, sql
):
    with session_conf(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert side_by_side(partial(check, spark, awkward)) > 0


@parametrize_sql_queries
def test_matches_sql_on_empty_tables(spark, empty, side_by_side, query, sql):
    side_by_side(partial(check, spark, empty))


@pytest.mark.parametrize(
    "other",
    [{"a": [1, 3]}, {"a": [1]}, {"b": [1, 2]}, {"a": [1.0, 2.0]}, {"a": [2, 1]}],
)
def test_comparison_detects_value_count_schema_and_order_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"a": [1, 2]}), pa.table(other), ordered=True)
