import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from plaudit.llm.corpus import load
from plaudit.plans.shared_storage import materialised
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_edge_case_documents,
    prose,
    write_corpus,
)


def test_each_stage_receives_previous_stage_output(spark, tmp_path, monkeypatch):
    passage = prose(999, 60)
    texts = {seed: prose(seed, 150 + seed) for seed in range(60)}
    texts |= {
        100: "too short",
        101: prose(101, 150).replace(" ", "$$$ "),
        102: texts[1].capitalize(),
        103: f"{texts[2]} end",
        104: f"{prose(104, 150)} {passage}",
        105: f"{prose(105, 150)}\n{passage}",
    }
    quality = [int(doc_id != 101) for doc_id in texts]
    label_columns = {
        "doc_id": list(texts),
        "quality": quality,
        "toxic": [None] * len(texts),
    }
    folder = write_corpus(tmp_path, list(texts.items()), **label_columns)
    inputs = []

    def spy_on(stage):
        def run_stage(spark, docs, sf_dir):
            assert docs.dtypes == load(spark, folder, "documents").dtypes
            inputs.append(collect_by_id(docs))
            return stage(spark, docs, sf_dir)

        return run_stage

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed_df = corpus_pipeline.run(spark, folder)

    dropped_ids = [
        sorted(before.keys() - after) for before, after in zip(inputs, inputs[1:])
    ]
    assert dropped_ids == [[100, 101], [1], [103], []]
    changed = {
        row.doc_id: row for row in inputs[-1].values() if row.text != texts[row.doc_id]
    }
    assert list(changed) == [105]
    assert changed[105].text == f"{prose(105, 150)}\n"
    assert changed[105].n_chars == len(changed[105].text)
    assert collect_by_id(packed_df).keys() == inputs[-1].keys()


@pytest.mark.parametrize(
    ("stage", "staying"),
    [
        (corpus_pipeline.drop_poor_documents, []),
        (corpus_pipeline.drop_exact_copies, range(1, len(EDGE_CASE_TEXTS))),
        (corpus_pipeline.drop_near_copies, range(len(EDGE_CASE_TEXTS))),
        (corpus_pipeline.cut_repeated_passages, range(2, len(EDGE_CASE_TEXTS))),
        (corpus_pipeline.pack_sequences, range(len(EDGE_CASE_TEXTS))),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, tmp_path, side_by_side, stage, staying
):
    folder = write_corpus(tmp_path, [])

    def check(stage, staying):
        extra_columns = dict.fromkeys(
            ["count", "row", "docs", "lang"], lit(None).cast("string")
        )
        docs = materialised(make_edge_case_documents(spark).withColumns(extra_columns))
        result_df = stage(spark, docs, folder)
        if stage is corpus_pipeline.pack_sequences:
            result_df = result_df.filter("start = 0")
        else:
            assert result_df.dtypes == docs.dtypes
        assert sorted(row.doc_id for row in result_df.collect()) == [*staying, 100, 101]
        assert stage(spark, docs.limit(0), folder).collect() == []

    side_by_side(check)
