from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from plaudit.llm.suffix import dedup, routing
from plaudit.llm.suffix.anchors import anchored_suffixes
from plaudit.llm.suffix.dedup import compute_span_removals, remove_duplicate_spans
from plaudit.llm.suffix.loser_tree import merge_runs
from plaudit.llm.suffix.runs import EMPTY_SPANS, Exchange, ReceivedRuns, merge_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)


def brute_force_dedup(rows, length):
    """Map each document ID to its removed spans and remaining bytes by checking every window."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            if window in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(window)
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        result[doc_id] = (
            [match.span() for match in re.finditer(b"\1+", removal_mask)],
            kept_bytes,
        )
    return result


def outcome(df):
    return {
        row.doc_id: ([tuple(span) for span in row.spans], row.kept_bytes)
        for row in df.collect()
    }


def make_repeated_span_corpus():
    rng = random.Random(5)
    passage = prose(1, 60, "é ß 東 ka lo")
    line = prose(2, 9)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 99,
        "a" * 100,
        "b" * 101,
        "\x00" * 150,
        "tick tock " * 80,
    ]
    for seed in range(10, 400):
        start = rng.randrange(200)
        parts = [
            prose(seed, 25),
            line,
            prose(-seed * 1000, 15),
            passage[start : start + seed],
        ]
        texts.append(
            " ".join(parts + [passage] * (seed % 3 == 0) + [prose(seed + 500, 5)])
        )
    texts += [texts[20]] * 30
    return list(zip(rng.sample(range(-(2**40), 2**62), len(texts)), texts))


@pytest.mark.parametrize(
    ("length", "tuning"),
    [
        (100, {}),
        (100, {"bucket_suffixes": 300}),
        (100, {"bucket_suffixes": 400, "fan_out": 3}),
        (23, {"bucket_suffixes": 3_000}),
        (2, {"bucket_suffixes": 50_000}),
    ],
)
def test_spans_and_kept_bytes_match_brute_force(spark, side_by_side, length, tuning):
    def check(length, tuning):
        rows = make_repeated_span_corpus()
        result_df = compute_span_removals(documents(spark, rows), length, **tuning)
        assert outcome(result_df) == brute_force_dedup(rows, length)

    side_by_side(check)


def test_results_are_unchanged_with_more_buckets_than_ranges(spark, monkeypatch):
    monkeypatch.setattr(routing, "MAX_RANGES", 2)
    rows = make_repeated_span_corpus()
    result_df = compute_span_removals(documents(spark, rows), bucket_suffixes=600)
    assert outcome(result_df) == brute_force_dedup(rows, 100)


@pytest.mark.together
def test_finds_duplicates_across_chunk_boundaries(spark):
    long_text = prose(3, 60_000)
    rows = [
        (1, long_text[130_900:131_300]),
        (2, long_text + long_text[261_000:263_000]),
        (3, long_text[-101:]),
    ]
    assert outcome(compute_span_removals(documents(spark, rows))) == brute_force_dedup(
        rows, 100
    )


@pytest.mark.together
def test_boilerplate_line_does_not_cause_bucket_skew(spark):
    line = prose(1, 14)
    rows = [
        (seed, f"{prose(seed, 12)} {line} {prose(seed + 9000, 12)}")
        for seed in range(2, 3000)
    ]
    docs = documents(spark, rows)
    plan = routing.plan_routing(
        docs, sum(len(text) for _, text in rows), 100, buckets=32
    )
    bucket_sizes = Counter()
    for suffixes in anchored_suffixes(pa.table(docs.toArrow()).to_batches(), 100):
        routed, bucket_ids = plan.routed(suffixes)
        bucket_sizes.update(
            bucket_ids[np.unique(routed.context, axis=0, return_index=True)[1]].tolist()
        )
    assert len(plan.crowded) > 0
    assert max(bucket_sizes.values()) < 3 * bucket_sizes.total() / 32


@pytest.mark.together
def test_duplicate_rows_count_as_one_document_and_null_id_rows_are_unchanged(spark):
    text = prose(1, 40)
    result_df = compute_span_removals(
        documents(spark, [(None, text), (1, text), (1, text), (2, text)])
    )
    row_counts = Counter(
        (row.doc_id, row.kept_bytes.decode()) for row in result_df.collect()
    )
    assert row_counts == {(None, text): 1, (1, text): 2, (2, ""): 1}


@pytest.mark.together
def test_span_removal_respects_utf8_boundaries_and_preserves_other_columns(spark):
    passage = prose(1, 40)
    rows = [(1, f"é{passage}é"), (2, f"a©{passage}èz"), (3, None)]
    rows += [(4, f"🙂{prose(2, 40)}🙂"), (5, f"東ق{prose(2, 40)}🙃�")]
    docs = with_conflicting_columns(documents(spark, rows))
    cleaned_df = remove_duplicate_spans(docs)
    assert cleaned_df.columns == docs.columns
    actual = collect_by_id(cleaned_df)
    assert [actual[doc_id].text for doc_id in (1, 2, 3, 5)] == [
        rows[0][1],
        "az",
        "",
        "東�",
    ]
    assert actual[2].spans == "other"


def to_record_batches(rows):
    return [
        pa.RecordBatch.from_pylist(
            [{"doc_id": doc_id, "text": text or ""} for doc_id, text in rows]
        )
    ]


def make_single_task_shuffle_blocks(rows, length, num_runs):
    return [
        block
        for run in range(num_runs)
        for suffixes in anchored_suffixes(
            to_record_batches(rows[run::num_runs]), length
        )
        for block in Exchange(1, 1).parcels(
            suffixes, np.zeros(len(suffixes), int), EMPTY_SPANS, run
        )
    ]


@pytest.mark.parametrize(("length", "step"), [(100, 50), (23, 200), (2, 5)])
def test_finds_duplicates_across_merge_batches_of_a_bucket(length, step):
    rows = make_repeated_span_corpus()
    batches = list(
        ReceivedRuns(make_single_task_shuffle_blocks(rows, length, 7), length).merged(
            step
        )
    )
    spans = [
        part
        for batch in batches
        for part in (batch.spans, dedup._find_duplicate_windows(batch, length))
    ]
    expected = brute_force_dedup(rows, length)
    assert len(batches) > 10
    assert merge_spans(np.vstack(spans)).tolist() == [
        [doc_id, *span] for doc_id, (removed, _) in expected.items() for span in removed
    ]


def test_peak_memory_is_bounded_for_bucket_of_near_duplicates():
    # Synthetic texts: random hex strings, plus a copy of each with every 90th character changed.
    texts = [random.Random(seed).randbytes(9_000).hex() for seed in range(120)]
    texts += [re.sub("(.{89}).", r"\1_", text) for text in texts]
    blocks = make_single_task_shuffle_blocks(list(enumerate(texts)), 100, len(texts))
    tracemalloc.start()
    try:
        num_rows = sum(len(batch) for batch in dedup._merge_and_scan(100, iter(blocks)))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert num_rows == 0
    assert peak_bytes < 9 * sum(map(len, texts))


def test_intermediate_shuffle_is_balanced_with_few_mappers_and_many_runs(monkeypatch):
    plan = routing.plan_routing(None, 0, 100, 1)
    exchange = Exchange(256, 128)
    blocks_per_task = Counter()
    suffixes = next(anchored_suffixes(to_record_batches([(1, prose(1, 40))]), 100))
    monkeypatch.setattr(dedup, "anchored_suffixes", lambda *_: [suffixes] * 16)
    for partition_id in range(8):
        context = SimpleNamespace(
            partitionId=lambda partition_id=partition_id: partition_id
        )
        monkeypatch.setattr(dedup.TaskContext, "get", lambda context=context: context)
        for batch in dedup._sort_runs(100, 1, plan, exchange, iter([])):
            blocks_per_task.update(batch["task"].to_pylist())
    assert blocks_per_task.total() == 128 and max(blocks_per_task.values()) <= 2


def test_empty_input_returns_no_rows(spark):
    assert (
        compute_span_removals(with_conflicting_columns(documents(spark, []))).collect()
        == []
    )


@given(
    st.lists(
        st.lists(st.text("ab", max_size=6).map(str.encode), max_size=8), max_size=7
    )
)
def test_loser_tree_merges_runs_and_reports_common_prefix_lengths(runs):
    def compute_lcps(strings):
        return [
            len(os.path.commonprefix(pair)) for pair in zip([b"", *strings], strings)
        ]

    def front_encode(run):
        return ((lcp, string[lcp:]) for lcp, string in zip(compute_lcps(run), run))

    strings, lcps, run_ids = merge_runs([front_encode(sorted(run)) for run in runs])
    expected = sorted(string for run in runs for string in run)
    assert [string[:-1] for string in strings] == expected
    assert lcps == compute_lcps(expected)
    assert sorted(zip(run_ids, expected)) == [
        (run_id, string) for run_id, run in enumerate(runs) for string in sorted(run)
    ]
