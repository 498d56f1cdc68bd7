import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from plaudit.llm import exact_dedup
from plaudit.llm.exact_dedup import Snapshot, find_exact_duplicates, match_batch
from plaudit.llm.fuse_filter import FuseFilter
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)


@pytest.mark.parametrize("size", [0, 1, 2, 100, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.random.default_rng(size).integers(
        2**64, size=size + 100_000, dtype=np.uint64
    )
    fuse_filter = FuseFilter.of(np.tile(keys[:size], 2))
    assert fuse_filter.may_hold(keys[:size]).all()
    assert fuse_filter.may_hold(keys[size:]).mean() < 1.5 / 256
    assert fuse_filter.table.nbytes < 1.2 * size + 100


@pytest.mark.parametrize(
    "options", [{}, {"batches": 1}, {"batches": 3, "shard_keys": 20}]
)
def test_duplicate_groups_are_independent_of_batching_and_sharding(
    spark, side_by_side, options
):
    def check(options):
        long_text = prose(1, 50_000)
        texts = [
            *EDGE_CASE_TEXTS,
            "École",
            long_text,
            *(prose(i % 97, 5) for i in range(300)),
        ]
        texts += [
            *["hot"] * 150,
            *EDGE_CASE_TEXTS,
            "école",
            "ONE",
            "one ",
            long_text.upper(),
            f"{long_text}.",
        ]
        rows = list(enumerate(texts, -5))
        ids_by_digest = defaultdict(list)
        for doc_id, text in rows:
            ids_by_digest[
                hashlib.sha256((text or "").encode().lower()).digest()
            ].append(doc_id)
        expected = [
            (doc_id, max(ids), len(ids), doc_id == max(ids), digest)
            for digest, ids in ids_by_digest.items()
            for doc_id in ids
        ]
        docs_df = with_conflicting_columns(
            documents(spark, [*rows, *rows[:20], (None, "hot")])
        )
        assert sorted(find_exact_duplicates(docs_df, **options).collect()) == sorted(
            expected
        )

    side_by_side(check)


@pytest.mark.together
def test_saved_snapshot_detects_duplicates_in_later_batch(spark, tmp_path):
    first_batch_df = documents(spark, [(i, f"text {i % 50}") for i in range(100)])
    Snapshot.seal(first_batch_df, match_batch(first_batch_df)).write(
        str(tmp_path / "first")
    )
    snapshot = Snapshot.read(spark, str(tmp_path / "first"))
    assert snapshot.docs.count() == 50

    second_batch_df = documents(
        spark, [(1_000 + i, f"TEXT {i}") for i in range(49, 2_000)]
    )
    members_df = match_batch(second_batch_df, [snapshot])
    duplicates_df = members_df.filter("group_id != doc_id").select("doc_id", "group_id")
    assert duplicates_df.collect() == [(1_049, 99)]
    assert 1 <= snapshot.screen(members_df.select("digest")).count() < 30


def test_hash_collisions_are_resolved_by_byte_comparison(spark, monkeypatch):
    original_normalise = exact_dedup._normalised

    def normalise_with_constant_digest(docs, with_text):
        return original_normalise(docs, with_text).withColumn("digest", lit(b"same"))

    monkeypatch.setattr(exact_dedup, "_normalised", normalise_with_constant_digest)
    rows_by_id = collect_by_id(
        find_exact_duplicates(documents(spark, enumerate("abAcBd")))
    )
    assert [rows_by_id[doc_id].keep_id for doc_id in range(6)] == [2, 4, 2, 3, 4, 5]
