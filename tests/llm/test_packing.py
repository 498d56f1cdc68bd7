import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plaudit.llm import queries
from plaudit.llm.corpus import load
from plaudit.llm.packing import PackingConfig, assemble_sequences, pack_documents
from plaudit.llm.segment_cache import get_tokenizer_path
from plaudit.llm.tiers import pack_windows, schedule_training_steps
from tests.llm.corpora import documents, make_edge_case_documents

TIERS = (8, 32, 128)


def check_packing(pieces):
    """Assert that each sequence is contiguous and fits its window, and return the padding ratio."""
    used, windows = Counter(), {}
    for piece in sorted(pieces, key=lambda row: row.offset):
        assert piece.offset == used[piece.sequence_id] and piece.length > 0
        used[piece.sequence_id] += piece.length
        assert used[piece.sequence_id] <= windows.setdefault(
            piece.sequence_id, piece.window
        )
    return 1 - used.total() / sum(windows.values())


@given(st.lists(st.integers(1, 400) | st.integers(1, 12), max_size=60))
def test_windows_contain_every_token_once_with_minimal_padding(lengths):
    windows = pack_windows(lengths, TIERS)
    tokens = [
        (doc, start + i)
        for window in windows
        for length, doc, start in window.pieces
        for i in range(length)
    ]
    assert sorted(tokens) == [
        (doc, i) for doc, length in enumerate(lengths) for i in range(length)
    ]
    for window in windows:
        assert window.size in TIERS
        assert (
            window.gap
            == window.size - sum(piece.length for piece in window.pieces)
            >= 0
        )
    assert sum(window.gap for window in windows) < TIERS[0]


def test_short_documents_fill_larger_windows_before_their_own_tier():
    windows = pack_windows([100, 28, 30, 2, 8], TIERS)
    layout = [
        (window.size, [piece.length for piece in window.pieces]) for window in windows
    ]
    assert layout == [(128, [100, 28]), (32, [30, 2]), (8, [8])]


def test_attention_cost_is_balanced_across_ranks():
    rng = random.Random(1)
    windows = pack_windows(
        [1 + int(rng.expovariate(1 / 40)) for _ in range(5_000)], TIERS
    )
    steps = list(schedule_training_steps(windows, TIERS, ranks=4))
    idle_cost = 0
    assert sum(map(len, steps)) == len(windows)
    for step in steps:
        assert len({window.size for _, window in step}) == 1
        costs = Counter()
        for rank, window in step:
            costs[rank] += window.attention_cost()
        idle_cost += 4 * max(costs.values()) - costs.total()
    assert idle_cost < 0.02 * sum(window.attention_cost() for window in windows)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.together
def test_edge_case_documents_round_trip_through_packing(spark, name):
    path = get_tokenizer_path(name)
    texts = ["it's <|endoftext|> ΟΔΟΣ Σ", "x" * 5_000, "a 's\n'll"]
    docs = make_edge_case_documents(spark).dropDuplicates(["doc_id"])
    docs = docs.unionByName(
        documents(spark, enumerate(texts, 200)), allowMissingColumns=True
    )
    packed_df = pack_documents(
        docs, path, PackingConfig(end_id=7, tiers=TIERS, pool_tokens=3_000)
    )
    pieces = packed_df.collect()
    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda row: row.start):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()

    tokenizer = Tokenizer.from_file(path)
    for row in docs.collect():
        expected = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert tokens_by_doc[row.doc_id] == [*expected, 7]
    check_packing(pieces)
    sequences = assemble_sequences(packed_df).orderBy("sequence_id").collect()
    sorted_pieces = sorted(pieces, key=lambda row: (row.sequence_id, row.offset))
    assert b"".join(row.token_ids for row in sequences) == b"".join(
        row.token_ids for row in sorted_pieces
    )


def test_duplicate_rows_are_each_packed(spark):
    path = get_tokenizer_path(queries.PACKING_TOKENIZER)
    packed_df = pack_documents(
        documents(spark, [(1, "one")] * 3), path, queries.PACKING
    )
    assert packed_df.select("doc_id", "start", "length").collect() == [(1, 0, 2)] * 3


@pytest.mark.together
def test_packed_corpus_has_correct_checksums_and_low_padding(spark, sample):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.PACKING_TOKENIZER))
    tokens_by_doc = {
        row.doc_id: np.array(
            [*tokenizer.encode(row.text, add_special_tokens=False).ids, 1], "<u4"
        )
        for row in load(spark, sample, "documents").collect()
    }
    pieces = queries.packing(spark, sample).orderBy("start").collect()
    packed_counts = Counter()
    for piece in pieces:
        tokens = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(tokens),
        )
        assert piece.ids_crc32 == zlib.crc32(
            tokens[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert check_packing(pieces) < 0.005
