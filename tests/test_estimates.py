"""Check that approximate aggregates are within their stated error bounds of the exact results."""

import pytest

from plaudit.operators.distributions import DELAY_QUANTILES, SCORE_QUANTILES
from plaudit.queries import audits
from plaudit.queries.common_sql import (
    ANALYSIS_CTE,
    LOG_CTE,
    millis_between,
    build_query,
    utc_date,
)
from tests.builders import collect_dicts
from tests.comparison import run_sql


@pytest.fixture(params=["sample", "awkward"])
def archive(request):
    return request.getfixturevalue(request.param)


def compute_exact_groups(archive, sql):
    return {row["key"]: row["members"] for row in run_sql(archive, sql).to_pylist()}


def assert_quantiles(row, group_values, quantiles, rank_error):
    count = len(group_values)
    assert row["reviews"] == count
    for name, quantile in quantiles.items():
        assert row[name] in group_values
        assert (
            sum(value < row[name] for value in group_values)
            <= (quantile + rank_error) * count
        )
        assert (
            sum(value <= row[name] for value in group_values)
            >= (quantile - rank_error) * count
        )


def test_score_quantiles(spark, archive):
    select_sql = "SELECT product AS key, list(sentiment_score) AS members FROM analysis GROUP BY ALL"
    scores = compute_exact_groups(
        archive, build_query(LOG_CTE, ANALYSIS_CTE, select_sql)
    )
    for row in collect_dicts(audits.approx_score_quantiles(spark, archive)):
        assert_quantiles(row, scores.pop(row["product"]), SCORE_QUANTILES, 0.01)
    assert not scores


def test_scoring_delays(spark, archive):
    select_sql = f"""
        SELECT {utc_date("scored_at")} AS key,
            list({millis_between("reviewed_at", "scored_at")}) AS members
        FROM log GROUP BY ALL"""
    delays = compute_exact_groups(archive, build_query(LOG_CTE, select_sql))
    for row in collect_dicts(audits.approx_scoring_delay(spark, archive)):
        assert row["max_ms"] == max(delays[row["scored_date"]])
        assert_quantiles(row, delays.pop(row["scored_date"]), DELAY_QUANTILES, 0.002)
    assert not delays


def test_distinct_reviews(spark, archive):
    select_sql = f"""
        SELECT product, {utc_date("scored_at")} AS day, list(review_id) AS ids
        FROM log GROUP BY ALL ORDER BY product, day"""
    exact_rows = run_sql(archive, build_query(LOG_CTE, select_sql)).to_pylist()
    estimates = audits.approx_distinct_reviews(spark, archive).orderBy(
        "product", "scored_date"
    )
    seen_ids = {}
    for row, exact in zip(collect_dicts(estimates), exact_rows, strict=True):
        cumulative_ids = seen_ids[exact["product"]] = seen_ids.get(
            exact["product"], set()
        ) | set(exact["ids"])
        assert (row["scored_date"], row["scorings"]) == (
            exact["day"],
            len(exact["ids"]),
        )
        assert row["distinct_day"] == pytest.approx(
            len(set(exact["ids"])), rel=0.05, abs=2
        )
        assert row["distinct_to_date"] == pytest.approx(
            len(cumulative_ids), rel=0.05, abs=2
        )
