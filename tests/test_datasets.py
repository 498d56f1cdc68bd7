import json
from collections import Counter
from itertools import batched

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, desc, explode, sequence

from plaudit import schemas
from plaudit.jobs import datasets as jobs
from plaudit.models import offline
from plaudit.models.inference import Model
from plaudit.operators import datasets
from plaudit.queries import datasets as queries
from plaudit.settings import GenerationConfig
from plaudit.sources.archive import load
from plaudit.sources.store import Store
from tests.builders import catalogue, collect_dicts, make_df, session_conf, values
from tests.comparison import assert_same_rows


def make_plan(plan_id, review_count, *mixes, stage="BASELINE"):
    label_mixes = [dict(zip(schemas.LABEL_MIX.names, mix)) for mix in mixes]
    return {
        "plan_id": plan_id,
        "stage": stage,
        "review_count": review_count,
        "mixes": label_mixes,
    }


@pytest.mark.together
def test_quota_jitter_is_uniform_bounded_and_independent_of_partitioning(spark):
    rows = [make_plan(n, 62, ("SKY", 65, 25, 10)) for n in range(2_000)]
    plans = make_df(spark, schemas.DATASET_PLANS, rows)
    quotas = datasets.compute_label_quotas(plans, seed=1)
    assert_same_rows(
        quotas, datasets.compute_label_quotas(plans.repartition(7), seed=1)
    )
    assert not quotas.exceptAll(datasets.compute_label_quotas(plans, seed=2)).isEmpty()

    jitter_counts = Counter()
    sorted_quotas = quotas.orderBy("plan_id", desc("sentiment"))
    for rows in batched(values(sorted_quotas, "base", "quota"), 3):
        base_quotas, (positive, neutral, negative) = zip(*rows)
        assert base_quotas == (40, 16, 6)
        assert negative == max(0, 62 - positive - neutral)
        jitter_counts[positive - 40, neutral - 16] += 1
    assert set(jitter_counts) == {(a, b) for a in range(-3, 4) for b in range(-3, 4)}
    assert max(jitter_counts.values()) < 2 * 2_000 / 49


def test_base_quotas_match_quotas_without_jitter(spark, awkward):
    quotas = queries.label_quotas(spark, awkward)
    base_quotas = quotas.filter("base > 0").select(
        *datasets.RANGE_KEY, col("base").alias("quota")
    )
    assert_same_rows(
        base_quotas, queries.quota_id_ranges(spark, awkward).select(base_quotas.columns)
    )
    assert quotas.filter("quota < 0").isEmpty()


def test_large_plan_is_split_into_contiguous_requests(spark):
    plans = make_df(
        spark, schemas.DATASET_PLANS, [make_plan(1, 25_003, ("SKY", 50, 7, 43))]
    )
    requests = datasets.split_ranges(
        datasets.assign_id_ranges(datasets.compute_label_quotas(plans)), 10
    )
    id_ranges = sorted(values(requests, "first_id", "last_id", "request_no"))
    assert [first for first, _, _ in id_ranges] == [1] + [
        last + 1 for _, last, _ in id_ranges[:-1]
    ]
    assert id_ranges[-1][1] == 25_003
    assert all(
        (first + 9) // 10 == (last + 9) // 10 == request_no
        for first, last, request_no in id_ranges
    )


@pytest.mark.together
def test_dataset_contains_valid_texts_from_first_parseable_reply_per_plan(
    spark, awkward, store
):
    requested_plan_ids = set(values(queries.quota_id_ranges(spark, awkward), "plan_id"))
    product_codes = values(load(spark, awkward, "products"), "product")
    replies = {}
    for reply in collect_dicts(
        load(spark, awkward, "dataset_replies").orderBy("reply_id")
    ):
        try:
            elements = json.loads(json.loads(reply["envelope"])["content"][0]["text"])
        except (ValueError, TypeError, LookupError):
            continue
        if isinstance(elements, list) and reply["plan_id"] in requested_plan_ids:
            replies.setdefault(reply["plan_id"], elements)
    expected = [
        (plan_id, position, text["product"], text["sentiment"], text["body"])
        for plan_id, elements in replies.items()
        for position, text in enumerate(elements, 1)
        if isinstance(text, dict) and isinstance(text["body"], str)
        if text["product"] in product_codes and text["sentiment"] in schemas.SENTIMENTS
    ]

    dataset = queries.labelled_dataset_job(spark, awkward, store.folder).orderBy(
        "review_id"
    )
    rows = values(dataset.drop("review_id"))
    assert sorted(rows) == sorted(expected) != rows
    assert values(dataset, "review_id") == list(range(1, len(expected) + 1))
    assert values(dataset, "plan_id") == sorted(values(dataset, "plan_id"))
    generated_count = sum(map(len, replies.values()))
    assert store[jobs.REJECTED_TEXTS].read().count() == generated_count - len(expected)
    assert set(
        values(store[jobs.UNANSWERED_PLANS].read(), "plan_id")
    ) == requested_plan_ids - set(replies)
    assert (
        set(values(store[jobs.WRITING_PROMPTS].read(), "plan_id")) == requested_plan_ids
    )


def test_review_id_assignment_depends_only_on_seed(spark, awkward, request):
    expected = queries.labelled_dataset_job(spark, awkward, seed=3)
    assert not expected.exceptAll(
        queries.labelled_dataset_job(spark, awkward, seed=4)
    ).isEmpty()
    request.getfixturevalue("small_tasks")
    table_names = "dataset_plans", "dataset_replies", "products"
    repartitioned = (load(spark, awkward, name).repartition(5) for name in table_names)
    assert_same_rows(
        jobs.assemble_dataset(Store(spark), *repartitioned, seed=3), expected
    )


@pytest.mark.together
def test_every_requested_id_gets_text_with_matching_product_and_label(spark, awkward):
    texts = queries.generate_labelled_text(spark, awkward)
    text_id = explode(sequence("first_id", "last_id")).alias("text_id")
    id_ranges = queries.quota_id_ranges(spark, awkward)
    expected = id_ranges.select("plan_id", text_id, "product", "sentiment")
    assert_same_rows(texts.drop("body"), expected)
    assert texts.filter("body IS NULL").isEmpty()
    assert texts.filter(
        "product = 'MINE' AND lower(body) NOT LIKE '%deep mine%'"
    ).isEmpty()


@pytest.mark.together
def test_drop_cause_appears_only_in_negative_texts_for_affected_product(spark, store):
    mixes = ("SKY", 50, 0, 50), ("MINE", 10, 0, 90)
    rows = [
        make_plan(1, 20, *mixes),
        make_plan(2, 20, *mixes, stage=datasets.DROP_STAGE),
    ]
    plans = make_df(spark, schemas.DATASET_PLANS, rows)
    texts = jobs.generate_texts(
        store, plans, catalogue(spark), offline.WRITING_MODEL, "run"
    )
    texts_with_cause = texts.filter(col("body").contains(GenerationConfig().cause))
    assert (
        values(texts_with_cause, "plan_id", "product", "sentiment")
        == [(2, "MINE", "NEGATIVE")] * 9
    )


def test_prompt_includes_configured_styles_and_cause(spark):
    rows = [make_plan(1, 5, ("SKY", 0, 0, 100), stage=datasets.DROP_STAGE)]
    plans = make_df(spark, schemas.DATASET_PLANS, rows)
    config = GenerationConfig(("ode", "fax"), "price")
    id_ranges = datasets.assign_id_ranges(datasets.compute_label_quotas(plans))
    (prompt,) = values(
        datasets.writing_prompts(id_ranges, plans, catalogue(spark), config), "prompt"
    )
    assert "styles: ode; fax." in prompt and '"cause":"price"' in prompt


def test_small_prompt_set_is_distributed_across_tasks(spark, store):
    def client(request):
        partition_id = str(TaskContext.get().partitionId())
        return offline.envelope(
            [{"id": 1, "product": "SKY", "sentiment": "NEUTRAL", "body": partition_id}]
        )

    plans = make_df(
        spark,
        schemas.DATASET_PLANS,
        [make_plan(n, 1, ("SKY", 0, 100, 0)) for n in range(40)],
    )
    parallelism = spark.sparkContext.defaultParallelism
    with session_conf(spark, {"spark.sql.shuffle.partitions": str(parallelism)}):
        texts = jobs.generate_texts(
            store, plans, catalogue(spark), Model(lambda: client), "run"
        )
    assert len(set(values(texts, "body"))) == parallelism


@pytest.mark.together
def test_texts_with_mismatched_label_are_treated_as_missing(spark, store):
    def client(request):
        labels = enumerate(["POSITIVE", "NEGATIVE"], 1)
        return offline.envelope(
            [
                {"id": n, "product": "SKY", "sentiment": label, "body": "text"}
                for n, label in labels
            ]
        )

    plans = make_df(spark, schemas.DATASET_PLANS, [make_plan(1, 3, ("SKY", 100, 0, 0))])
    texts = jobs.generate_texts(
        store, plans, catalogue(spark), Model(lambda: client), "run"
    )
    assert values(texts.orderBy("text_id"), "body") == ["text", None, None]


@pytest.mark.parametrize(
    "query",
    [
        queries.label_quotas,
        queries.labelled_dataset_job,
        queries.generate_labelled_text,
    ],
)
@pytest.mark.together
def test_returns_no_rows_without_plans(spark, empty, query):
    assert query(spark, empty).isEmpty()
