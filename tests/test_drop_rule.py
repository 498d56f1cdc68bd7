"""Unit tests for the drop detection logic that run without Spark."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plaudit.drops import settle
from plaudit.drops.scan import Scan, State, ReviewSegment, drop_percentage
from plaudit.settings import DropRule
from tests.plain_detector import compute_reference_alerts

SMALL_RULE = DropRule(baseline_size=3, window_size=2)
IDLE = "idle"

rules = st.builds(
    DropRule,
    baseline_size=st.integers(1, 6),
    window_size=st.integers(1, 4),
    threshold_pct=st.sampled_from([0.0, 0.07, 10.0, 20.0, 33.335, 50.0]),
)
histories = st.lists(
    st.tuples(
        st.sampled_from([-5, 0, 10, 40, 64, 80, 100]),
        st.sampled_from([0, 50, 100, 100, 255, -100]),
        st.sampled_from([False, False, False, True]),
    ),
    max_size=60,
)
thorough_settings = settings(max_examples=400, deadline=None, database=None)


def make_segment(reviews, rule, start=0, stop=None):
    lookback = min(start, rule.window_size - 1)
    rows = np.array(reviews[start - lookback : stop], dtype=np.int64).reshape(-1, 3)
    scores, weight_hundredths, idle_after = rows.T
    idle_after[:lookback] = 0
    return ReviewSegment(
        rule,
        scores * weight_hundredths,
        weight_hundredths,
        idle_after,
        lookback,
        len(rows),
    )


def extract_alerts(scan):
    means = scan.stretch.window_means
    return [
        (row, float(drop_percentage(baseline, means[row])), idle)
        for row, baseline, idle in scan.alerts
    ]


def converge_entry_states(blocks, threshold_pct):
    """Return each block's converged entry state plus the final exit state, and the pass count."""
    converged, estimates, passes = [], [State()], 0
    while estimates:
        pending_blocks = blocks[len(converged) :]
        scans = [
            Scan(block, state, threshold_pct)
            for block, state in zip(pending_blocks, estimates)
        ]
        states, num_converged = settle.propagate_states(
            list(map(settle.outcome_of, scans)), len(converged), len(blocks)
        )
        converged, estimates, passes = (
            converged + states[:num_converged],
            states[num_converged:],
            passes + 1,
        )
    return converged, passes


@pytest.mark.parametrize(
    ("events", "expected"),
    [
        pytest.param([10, IDLE], [], id="window not full"),
        pytest.param([64, 64], [(5, 20.0, False)], id="threshold is inclusive"),
        pytest.param(
            [64, 65, 50], [(6, 24.59, False)], id="baseline takes the newest review"
        ),
        pytest.param([(20, 300), (80, 50)], [(5, 64.29, False)], id="weights count"),
        pytest.param(
            [40, 40, 30, 30, 20], [(5, 50.0, False), (8, 68.75, False)], id="cooldown"
        ),
        pytest.param(
            [40, 40, IDLE], [(5, 50.0, False), (5, 50.0, True)], id="silence repeats"
        ),
        pytest.param(
            [40, 40, 100, IDLE, 20],
            [(5, 50.0, False), (7, 29.41, False)],
            id="silence ends cooldown",
        ),
        pytest.param(
            [40, 40, 10, 10, IDLE], [(5, 50.0, False)], id="silence after cooldown"
        ),
        pytest.param([(1, 0), (1, 0), (1, 0)], [], id="weightless window is no drop"),
    ],
)
def test_alerts_after_three_baseline_scores_of_80(events, expected):
    reviews = []
    for event in [80, 80, 80, *events]:
        if event == IDLE:
            reviews[-1] = (*reviews[-1][:2], True)
        else:
            reviews.append(
                (*(event if isinstance(event, tuple) else (event, 100)), False)
            )
    alerts = extract_alerts(
        Scan(make_segment(reviews, SMALL_RULE), State(), SMALL_RULE.threshold_pct)
    )
    assert [(row + 1, drop, idle) for row, drop, idle in alerts] == expected


def test_sustained_drop_alerts_every_sixteen_reviews():
    reviews = [(80, 100, False)] * 60 + [(40, 100, False)] * 47
    scan = Scan(make_segment(reviews, DropRule()), State(), 20.0)
    assert [alert.row + 1 for alert in scan.alerts] == [75, 91, 107]
    assert scan.exit == State(107, 60, 480_000, 6_000, cooldown=15, alerts=3)


@thorough_settings
@given(histories, rules)
def test_scan_matches_reference(reviews, rule):
    scan = Scan(make_segment(reviews, rule), State(), rule.threshold_pct)
    assert extract_alerts(scan) == compute_reference_alerts(reviews, rule)


@thorough_settings
@given(histories.filter(len), rules, st.integers(1, 9))
def test_converged_states_match_sequential_scan(reviews, rule, block_size):
    starts = range(0, len(reviews), block_size)
    blocks = [
        make_segment(reviews, rule, start, start + block_size) for start in starts
    ]
    prefixes = [
        make_segment(reviews, rule, 0, stop) for stop in [*starts, len(reviews)]
    ]
    expected = [Scan(prefix, State(), rule.threshold_pct).exit for prefix in prefixes]
    assert converge_entry_states(blocks, rule.threshold_pct)[0] == expected


@pytest.mark.parametrize(
    "level",
    [
        pytest.param(lambda time: 70 + 0 * time, id="steady"),
        pytest.param(lambda time: 35 + 0 * time, id="low and noisy"),
        pytest.param(lambda time: 70 - 40 * (time > 0.1), id="lasting drop"),
        pytest.param(lambda time: 70 - 40 * time, id="slow decline"),
    ],
)
def test_200_blocks_converge_within_20_passes(level):
    block_size, num_blocks = 1_000, 200
    rng = np.random.default_rng(0)
    scores = level(np.linspace(0, 1, block_size * num_blocks)) + rng.integers(
        -29, 31, block_size * num_blocks
    )
    reviews = np.stack(
        [scores, rng.integers(50, 301, len(scores)), np.zeros(len(scores))], axis=1
    )
    blocks = [
        make_segment(reviews, DropRule(), i * block_size, (i + 1) * block_size)
        for i in range(num_blocks)
    ]
    states, passes = converge_entry_states(blocks, 20.0)
    assert states[-1] == Scan(make_segment(reviews, DropRule()), State(), 20.0).exit
    assert passes <= 20


def test_open_blocks_per_pass_are_capped(monkeypatch):
    monkeypatch.setattr(settle, "MAX_OPEN_BLOCKS", 5)
    outcome = settle.outcome_of(
        Scan(make_segment([(80, 100, False)] * 9, SMALL_RULE), State(), 20.0)
    )
    states, num_converged = settle.propagate_states([outcome], first=1_000, last=10**9)
    assert len(states) - num_converged == 5
