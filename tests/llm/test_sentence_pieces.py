import random
from itertools import count, islice, product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from plaudit.llm import queries
from plaudit.llm.corpus import load
from plaudit.llm.segment_cache import SegmentCache, get_tokenizer_path
from plaudit.llm.sentence_pieces import SentencePieceModel, decode, encode
from plaudit.llm.viterbi import Viterbi
from tests.llm.corpora import collect_by_id, documents, make_edge_case_documents

TEXTS = (
    st.text(max_size=40)
    | st.text("abc -=\n▁é東", max_size=120)
    | st.text("thein ", max_size=80)
)


def as_unigram(content):
    """Convert a model to a synthetic unigram vocabulary, keeping its special and byte pieces."""
    model = sentencepiece_model_pb2.ModelProto.FromString(content)
    rng = random.Random(1)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    del model.pieces[3 + 256 :]
    for length in range(1, 6):
        for letters in product("abc▁", repeat=length):
            if length == 1 or rng.random() < 0.4:
                model.pieces.add(piece="".join(letters), score=-rng.randint(8, 120) / 8)
    return model.SerializeToString()


@pytest.fixture(scope="module")
def model_path():
    return get_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module", params=[bytes, as_unigram], ids=["bpe", "unigram"])
def models(request, model_path):
    content = request.param(Path(model_path).read_bytes())
    return SentencePieceModel(content), SentencePieceProcessor(model_proto=content)


@settings(deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_encode_and_decode_match_sentencepiece_library(models, texts):
    model, reference = models
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert model.decode(ids) == [
        reference.decode(reference.encode(text)) for text in texts
    ]


@pytest.mark.parametrize("by_merges", [False, True])
def test_viterbi_streams_pieces_with_bounded_lookahead(by_merges):
    chars_read = count()
    stream = ("abc"[i % 3] for i in chars_read)
    viterbi = Viterbi(
        {"a": -3, "b": -3, "c": -3, "ab": -2, "ca": -2.5, "abc": -1}, by_merges
    )
    assert list(islice(viterbi.pieces(stream), 1_000)) == ["abc"] * 1_000
    assert next(chars_read) <= 3_000 + 4 * viterbi.window


def test_cache_eviction_does_not_change_results():
    cache = SegmentCache(
        lambda segments: [list(segment.encode()) for segment in segments], max_bytes=40
    )
    for texts in (
        [["ab", "c"], []],
        [["c", "de", "ab", "f"]],
        [[]],
        [["f", "g"], ["ab", "g"]],
    ):
        expected = [list("".join(segments).encode()) for segments in texts]
        assert (
            cache.ids_of(pa.array(texts, pa.list_(pa.string()))).to_pylist() == expected
        )


def test_edge_case_documents_round_trip(spark, model_path):
    docs = make_edge_case_documents(spark)
    encoded_df = encode(docs, model_path)
    assert encoded_df.filter("round_trip").count() == docs.count()
    assert (
        decode(encoded_df, model_path)
        .exceptAll(docs.select("doc_id", "text").fillna(""))
        .isEmpty()
    )


def test_literal_space_marker_fails_round_trip_and_null_ids_decode_to_empty(
    spark, model_path
):
    assert not encode(documents(spark, [(1, "a▁b")]), model_path).first().round_trip
    ids_df = spark.createDataFrame(
        [(1, None), (2, [1, None, 2])], "doc_id INT, token_ids ARRAY<INT>"
    )
    assert [row.text for row in decode(ids_df, model_path).collect()] == ["", ""]


def test_corpus_token_ids_match_sentencepiece_library(spark, sample, model_path):
    reference = SentencePieceProcessor(model_path)
    actual = collect_by_id(queries.piece_encoding(spark, sample))
    for row in load(spark, sample, "documents").collect():
        ids = reference.encode(row.text)
        assert actual[row.doc_id][1:] == (ids, True, len(ids))
