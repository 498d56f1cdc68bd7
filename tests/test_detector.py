import random

import pytest
from pyspark.sql.functions import col, explode, lit

from plaudit import schemas
from plaudit.drops.blocks import BLOCK_ROWS_CONF, BlockedLog
from plaudit.drops.detector import END_OF_TIME, Detection, severity
from plaudit.settings import DropRule
from tests.builders import at, make_df, make_scored_log, scoring, session_conf, values
from tests.plain_detector import compute_reference_alerts

SMALL_RULE = DropRule(baseline_size=3, window_size=2)


def test_alert_has_rounded_metrics_and_triggering_review_timestamp(spark):
    alerts = Detection(
        make_scored_log(spark, [80, 80, 80, 64, 65, 50]), SMALL_RULE
    ).alerts()
    columns = (
        "previous_average",
        "current_average",
        "drop_percentage",
        "severity",
        "alerted_at",
    )
    assert values(alerts, *columns, "window_seqs") == [
        (76.25, 57.5, 24.59, "MEDIUM", at(6), [5, 6])
    ]


def test_severity_thresholds_are_inclusive_and_configurable(spark):
    drops = spark.range(1).select(
        explode(lit([19.99, 20.0, 39.99, 40.0, 50.0])).alias("drop")
    )

    def get_severities(rule):
        return values(drops.select(severity(col("drop"), rule).alias("grade")), "grade")

    assert get_severities(DropRule()) == ["LOW", "MEDIUM", "MEDIUM", "HIGH", "CRITICAL"]
    strict_rule = DropRule(critical_pct=30, high_pct=20, medium_pct=10)
    assert get_severities(strict_rule) == [
        "MEDIUM",
        "HIGH",
        "CRITICAL",
        "CRITICAL",
        "CRITICAL",
    ]


def test_decision_trace_reports_every_phase(spark):
    trace = Detection(
        make_scored_log(spark, [80, 80, 80, 80, 80, 10, 10, 80, 80]), SMALL_RULE
    ).decisions()
    assert values(
        trace.orderBy("seq"), "decision", "baseline_reviews", "drop_percentage"
    )[2:] == [
        ("warmup", 3, None),
        ("filling", 3, None),
        ("absorbed", 4, 0.0),
        ("alert", 4, 43.75),
        ("cooldown", 4, None),
        ("cooldown", 4, None),
        ("absorbed", 5, 0.0),
    ]


@pytest.mark.parametrize("block_rows", [25, 10_000])
def test_custom_rule_with_idle_checks_matches_reference(spark, block_rows):
    rule = DropRule(baseline_size=30, window_size=4, threshold_pct=12.5, idle_seconds=3)
    rng, elapsed_seconds = random.Random(5), 0
    reviews = [
        (rng.randint(1, 100), rng.choice([0, 55, 300]), rng.random() < 0.1)
        for _ in range(199)
    ]
    reviews.append((1, 300, True))
    rows = []
    for seq, (score, weight_hundredths, idle_after) in enumerate(reviews):
        rows.append(
            scoring(seq, score, weight_hundredths / 100, scored_at=at(elapsed_seconds))
        )
        elapsed_seconds += 3 if idle_after else 2
    scored_log = make_df(spark, schemas.SCORED_REVIEWS, rows)

    with session_conf(spark, {BLOCK_ROWS_CONF: str(block_rows)}):
        alerts = Detection(scored_log, rule, now_micros=END_OF_TIME).alerts()
    alerts = alerts.withColumn("idle", col("raised_by") == "idle")
    actual = values(alerts.orderBy("alert_seq"), "seq", "drop_percentage", "idle")
    assert actual == compute_reference_alerts(reviews, rule)
    assert {idle for *_, idle in actual} == {False, True}


def test_task_input_is_limited_to_one_block_plus_context_rows(spark):
    with session_conf(spark, {BLOCK_ROWS_CONF: "100"}):
        blocks = BlockedLog(make_scored_log(spark, [50] * 1_000), DropRule())
    block_sizes = blocks.visit(
        lambda block, _: [{"rows": [len(block.reviews)]}],
        schemas.build_schema(product=schemas.STRING, rows=schemas.LONG),
    )
    assert sorted(values(block_sizes, "rows")) == [114, 116] + [130] * 8


def test_only_products_exceeding_block_size_are_split(spark):
    products = ["BUSY"] * 101 + ["FULL"] * 100 + ["RARE"]
    rows = [scoring(seq, 50, product=product) for seq, product in enumerate(products)]
    with session_conf(spark, {BLOCK_ROWS_CONF: "100"}):
        blocks = BlockedLog(make_df(spark, schemas.SCORED_REVIEWS, rows), DropRule())
    packed_blocks = values(blocks.packed, "product", "block", "reviews")
    assert sorted(packed_blocks) == [("BUSY", 0, 100), ("BUSY", 1, 1)]


@pytest.mark.parametrize("setting", ["baseline_size", "window_size", "idle_seconds"])
def test_sizes_must_be_positive(setting):
    with pytest.raises(ValueError, match=setting):
        DropRule(**{setting: 0})
