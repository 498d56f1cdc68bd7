import random
from itertools import combinations

import numpy as np
import pytest

from plaudit.llm import near_dedup
from plaudit.llm.components import connected_components, merge_components
from plaudit.llm.near_dedup import find_near_duplicates
from plaudit.llm.sketches import SimilarityConfig, sketch
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)


def brute_force_clusters(rows, shingle_words, threshold_pct):
    """Map each document ID to its shingle count and its cluster's minimum ID, comparing all pairs."""
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_words, 0) + 1) if words else []
        shingles[doc_id] = {tuple(words[i : i + shingle_words]) for i in starts}
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        if left and 100 * len(left & right) >= threshold_pct * len(left | right):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingles[doc_id]), min(cluster))
        for doc_id, cluster in clusters.items()
    }


def edited(rng, text, num_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_near_duplicate_corpus():
    """Build rows with a loose cluster, a long chain, near-threshold pairs and a common passage."""
    rng, passage = random.Random(1), prose(3, 90)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        "One\ttwo",
        prose(1, 120),
    ]
    texts += [edited(rng, prose(1, 120), rng.randint(0, 4)) for _ in range(150)]
    chain = prose(2, 400).split()
    texts += [" ".join(chain[i : i + 100]) for i in range(0, 300, 6)]
    for seed in range(10, 50):
        texts += [prose(seed, 100), edited(rng, prose(seed, 100), seed % 5)]
        texts += [f"{passage} {prose(seed + 100, seed - 8)}"]
    return list(zip(rng.sample(range(-(2**40), 2**62), len(texts)), texts))


@pytest.mark.parametrize(
    ("similarity", "block_bytes"),
    [
        (SimilarityConfig(), 1 << 20),
        (SimilarityConfig(3, 85), 1 << 20),
        (SimilarityConfig(3, 85), 30_000),
    ],
)
def test_clusters_match_brute_force(spark, side_by_side, similarity, block_bytes):
    def check(similarity, block_bytes):
        rows = make_near_duplicate_corpus()
        actual = find_near_duplicates(
            documents(spark, rows), similarity, block_bytes
        ).collect()
        expected = brute_force_clusters(
            rows, similarity.shingle_words, similarity.threshold_pct
        )
        assert {
            row.doc_id: (row.n_shingles, row.component_id) for row in actual
        } == expected
        assert all(row.kept == (row.doc_id == row.component_id) for row in actual)

    side_by_side(check)


def test_dissimilar_clusters_skip_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(similarity, tile):
        raise AssertionError("members were compared with each other")

    monkeypatch.setattr(near_dedup, "_spanning_forest", fail_if_called)
    templates = [f"{prose(1, 250)} {prose(seed, 60)}" for seed in (2, 3)]
    rows = [(doc_id, f"{templates[doc_id % 2]} copy{doc_id}") for doc_id in range(400)]
    actual = find_near_duplicates(documents(spark, rows)).collect()
    assert {row.doc_id: row.component_id for row in actual} == {
        i: i % 2 for i in range(400)
    }


@pytest.mark.together
def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{i}" for i in range(24)]
    long_text = prose(1, 50_000)
    rows = [
        (1, " ".join(words)),
        *[(2, " ".join(words[:20]))] * 2,
        (3, " ".join(words[5:])),
    ]
    rows += [
        (4, long_text),
        (5, f"{long_text} end"),
        (6, f"{long_text} {prose(2, 15_000)}"),
        (None, long_text),
    ]
    result_df = find_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).orderBy("doc_id")
    assert [row.component_id for row in result_df.collect()] == [1, 1, 3, 4, 4, 6]


@pytest.mark.parametrize("size", [2, 40, 20_000])
def test_sketches_fill_every_bin_and_estimate_jaccard_similarity(size):
    elements = np.random.default_rng(size).integers(
        2**63, size=size * 3 // 2, dtype=np.uint64
    )
    left, right = sketch([elements[:size], elements[size // 2 :]], bins=1_024)
    assert max(left.max(), right.max()) < np.iinfo(np.uint64).max
    assert (left == right).mean() == pytest.approx(1 / 3, abs=0.05)


@pytest.mark.together
def test_long_path_forms_one_component(spark):
    path = random.Random(2).sample(range(300), 300)
    edges_df = spark.createDataFrame(
        [*zip(path, path[1:]), (500, 501), (7, 7)], "a BIGINT, b BIGINT"
    )
    actual = collect_by_id(
        connected_components(edges_df).withColumnRenamed("node", "doc_id")
    )
    expected = {**dict.fromkeys(range(1, 300), 0), 501: 500}
    assert {node: row.smallest for node, row in actual.items()} == expected


@pytest.mark.together
@pytest.mark.parametrize(
    ("links", "expected"),
    [
        ([], [(2, 1), (6, 5), (7, 5), (9, 8)]),
        ([(5, 3), (3, 1), (1, 3)], [(2, 1), (3, 1), (5, 1), (6, 1), (7, 1), (9, 8)]),
    ],
)
def test_merge_components_relabels_all_members(spark, links, expected):
    components_df = spark.createDataFrame(
        [(2, 1), (6, 5), (7, 5), (9, 8)], "node BIGINT, smallest BIGINT"
    )
    merged_df = merge_components(
        components_df, spark.createDataFrame(links, "a BIGINT, b BIGINT")
    )
    assert sorted(map(tuple, merged_df.collect())) == expected
