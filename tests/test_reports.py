from datetime import timedelta

import pytest

from plaudit.queries import rankings, reports
from tests.builders import at, scoring, values, write_archive
from tests.comparison import assert_same_rows


def test_running_ranking_computes_cumulative_totals_and_averages(spark, tmp_path):
    log = [scoring(1, 90, 3.0), scoring(2, 20, 0.5), scoring(3, 50, 1.5)]
    history = rankings.running_ranking(
        spark, write_archive(tmp_path, scored_reviews=log)
    )
    assert values(history.orderBy("seq").drop("seq", "product", "reviewed_at")) == [
        (1, 90, 3.0, 90.0, 90.0),
        (2, 110, 3.5, 55.0, 80.0),
        (3, 160, 5.0, 53.33, 71.0),
    ]


def test_leaderboard_keeps_timestamp_ties_and_counts_late_rows_only_between_them(
    spark, tmp_path
):
    event_times = [1, 9, 2, 9, 3]
    log = [
        scoring(seq, 10, reviewed_at=at(second))
        for seq, second in enumerate(event_times)
    ]
    leaderboard = reports.product_leaderboard(
        spark, write_archive(tmp_path, scored_reviews=log)
    )
    assert values(leaderboard, "reviews", "total_score") == [(2, 20), (4, 40)]


@pytest.mark.parametrize(
    "report",
    [
        reports.sentiment_breakdown,
        reports.drop_annotations,
        reports.raw_scores,
        reports.weighted_score_trend,
        reports.rolling_average,
        reports.recent_scores,
        reports.weighted_vs_unweighted,
        reports.score_bands,
        reports.reputation_vs_score,
        reports.review_feed,
    ],
)
def test_product_filter_matches_filtering_the_full_report(spark, awkward, report):
    full_df = report(spark, awkward)
    expected = full_df.filter(full_df.product.isin("SKY_2", "ÉTÉ"))
    assert not expected.isEmpty()
    assert_same_rows(report(spark, awkward, products=["SKY_2", "ÉTÉ"]), expected)


def test_filtered_top_reviews_match_precomputed_list(spark, awkward):
    top_reviews = reports.top_reviews_per_product(spark, awkward)
    expected = top_reviews.filter(
        "product = 'SKY_2' AND list_name = 'lightest'"
    ).orderBy("place")
    actual = reports.lowest_weight_reviews(spark, awkward, products="SKY_2")
    assert values(actual, "review_id", "review") == values(
        expected, "review_id", "review"
    )


def test_reassigned_review_is_not_listed_under_previous_product(spark, tmp_path):
    log = [scoring(1, 99), scoring(2, 5, review_id=1, product="MINE"), scoring(3, 50)]
    best = reports.best_reviews(
        spark, write_archive(tmp_path, scored_reviews=log), products="SKY"
    )
    assert values(best, "review_id") == [3]


def test_previews_are_truncated_by_character_count(spark, tmp_path):
    archive = write_archive(tmp_path, scored_reviews=[scoring(1, 50, body="🎮" * 151)])
    assert values(reports.review_feed(spark, archive), "review") == ["🎮" * 150]
    assert values(reports.highest_weight_reviews(spark, archive), "review") == [
        "🎮" * 120
    ]
    assert values(reports.worst_reviews(spark, archive), "review") == ["🎮" * 151]


def test_time_range_is_inclusive_and_rolling_average_uses_earlier_rows(spark, tmp_path):
    archive = write_archive(
        tmp_path, scored_reviews=[scoring(n, n) for n in range(1, 41)]
    )
    recent_df = reports.recent_scores(
        spark, archive, span=timedelta(seconds=1), end=at(31)
    )
    assert sorted(values(recent_df, "review_id", "rolling_avg")) == [
        (30, 23.0),
        (31, 24.0),
    ]
