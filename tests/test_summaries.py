import json

import pytest

from plaudit.drops.detector import Detection
from plaudit.drops.summaries import FAILED_SUMMARY, ModelSummaries, with_bodies
from plaudit.jobs import alerting
from plaudit.models import offline
from plaudit.models.inference import Model
from plaudit.queries import drops
from plaudit.queries.common_sql import (
    LOG_CTE,
    NUMBERED_CTE,
    SUMMARISED_CTE,
    checks,
    build_query,
)
from plaudit.settings import CallLimits, DropRule
from plaudit.sources.store import PRODUCT_ALERTS
from tests.builders import at, collect_dicts, make_scored_log, values
from tests.comparison import assert_same_rows, run_sql

SMALL_RULE = DropRule(baseline_size=3, window_size=2)
FOUR_ALERT_SCORES = [80] * 3 + [10] * 11


def make_chaining_summariser(**options):
    """Build a summariser that appends the latest review to the previous summary and fails on the second alert."""

    def fake_client(request):
        previous_summary, bodies_json = request.prompt.split("|")
        latest_body = json.loads(bodies_json)[-1]
        if latest_body == "text 8":
            raise OSError("down")
        return offline.envelope({"summary": f"{previous_summary}, {latest_body}"})

    model = Model(lambda: fake_client, CallLimits(attempts=1))
    return ModelSummaries(model, "{LAST_SUMMARY}|{BODIES}", **options)


EXPECTED_CHAINED_SUMMARIES = [
    "None, text 5",
    FAILED_SUMMARY,
    "None, text 5, text 11",
    "None, text 5, text 11, text 14",
]


@pytest.mark.parametrize("alerts_per_wave", [1, 100])
@pytest.mark.together
def test_each_summary_builds_on_last_successful_summary(spark, alerts_per_wave):
    log_df = make_scored_log(spark, FOUR_ALERT_SCORES)
    summarise = make_chaining_summariser(alerts_per_wave=alerts_per_wave)
    summarised_df = summarise(
        with_bodies(Detection(log_df, SMALL_RULE).alerts(), log_df)
    ).orderBy("alert_seq")
    assert values(summarised_df, "summary") == EXPECTED_CHAINED_SUMMARIES
    assert values(summarised_df, "prompt")[2] == 'None, text 5|["text 10","text 11"]'


@pytest.mark.together
def test_summaries_and_window_bodies_persist_across_loads(spark, store):
    log_df = make_scored_log(spark, FOUR_ALERT_SCORES)
    for first_seq, last_seq in [(1, 7), (8, 10), (11, 14)]:
        load_df = log_df.filter(log_df.seq.between(first_seq, last_seq))
        alerting.watch_for_drops(
            store, load_df, f"from-{first_seq}", SMALL_RULE, make_chaining_summariser()
        )
    assert (
        values(store[alerting.ALERT_LOG].read().orderBy("alert_seq"), "summary")
        == EXPECTED_CHAINED_SUMMARIES
    )
    alerts_df = store[PRODUCT_ALERTS].read()
    assert values(alerts_df, "summary", "first_detected", "alerted_at") == [
        (EXPECTED_CHAINED_SUMMARIES[3], at(5), at(14))
    ]


@pytest.mark.together
def test_requests_contain_window_bodies_and_last_recorded_summary(spark, awkward):
    expected_sql = build_query(
        LOG_CTE,
        NUMBERED_CTE,
        checks(),
        SUMMARISED_CTE,
        """
        SELECT product, alert_seq,
            (SELECT to_json(list(body ORDER BY n))::VARCHAR FROM numbered r
             WHERE r.product = a.product AND r.n BETWEEN a.n - 14 AND a.n) AS bodies,
            coalesce(nullif(lag(answer IGNORE NULLS) OVER (PARTITION BY product ORDER BY n), ''),
                'None') AS previous
        FROM summarised a ORDER BY product, alert_seq""",
    )
    requests_df = drops.summary_requests(
        spark, awkward, "{LAST_SUMMARY} after {BODIES}"
    )
    rows = collect_dicts(requests_df.orderBy("product", "alert_seq"))
    assert len({row["previous_summary"] for row in rows}) > 3
    for row, expected in zip(
        rows, run_sql(awkward, expected_sql).to_pylist(), strict=True
    ):
        assert row["bodies"] == json.loads(expected["bodies"])
        assert row["previous_summary"] == expected["previous"]
        assert row["prompt"] == f"{expected['previous']} after {expected['bodies']}"


@pytest.mark.together
def test_offline_model_chains_summaries_for_every_alert(spark, sample):
    summarised_df = drops.complaint_summary(spark, sample)
    key_cols = ["product", "alert_seq"]
    assert_same_rows(
        summarised_df.select(key_cols),
        drops.drop_alerts(spark, sample).select(key_cols),
    )
    last_summary_by_product = {}
    for row in collect_dicts(summarised_df.orderBy(key_cols)):
        assert row["summarised"] and row["summary"].count(".") == 2
        assert row["previous_summary"] == last_summary_by_product.get(
            row["product"], "None"
        )
        last_summary_by_product[row["product"]] = row["summary"]
