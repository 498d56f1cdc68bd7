import asyncio
import json
import time
import tracemalloc
import uuid

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, repeat, rpad

from plaudit import schemas
from plaudit.folders import Folder
from plaudit.jobs.model_scoring import score_reviews
from plaudit.models import offline, prompts
from plaudit.models.inference import (
    REPLY_SCHEMA,
    ModelConnection,
    Model,
    answer_field,
    run_dialogues,
    infer,
    validate,
)
from plaudit.operators.dictionary import resolve_products
from plaudit.queries.consumer import live_model_stream
from plaudit.queries.scoring import hosted_model_scoring, model_inference
from plaudit.settings import Batching, CallLimits
from plaudit.sources.archive import load
from tests import awkward_archive
from tests.builders import (
    catalogue,
    make_df,
    review,
    collect_stage_metrics,
    values,
    write_archive,
)
from tests.comparison import assert_same_rows

FAST_LIMITS = CallLimits(timeout_seconds=0.2, backoff_seconds=0, attempts=2)


def run_prompts(client, prompt_texts, limits=FAST_LIMITS):
    with ModelConnection(
        Model(lambda: client, limits), prompts.LENGTH_REPLY_SCHEMA
    ) as connection:
        return connection.run_all(connection.ask, prompt_texts)


def test_failures_are_retried_and_isolated_per_prompt():
    def client(request):
        if request.prompt == "hangs":
            time.sleep(1)
        if request.prompt == "throws" or (
            request.prompt == "recovers" and request.attempt == 1
        ):
            raise OSError("down")
        # Synthetic invalid replies.
        wrong_type_reply = offline.envelope({"length": "2"})
        invalid_replies = {
            "torn": '{"content":[',
            "mistyped": wrong_type_reply,
            "none": None,
        }
        return invalid_replies.get(request.prompt, offline.envelope({"length": 2}))

    replies = run_prompts(
        client, ["fine", "recovers", "hangs", "throws", "torn", "mistyped", "none"]
    )
    assert [reply.attempts for reply in replies] == [1, 2, 2, 2, 2, 2, 2]
    assert [reply.value for reply in replies] == [{"length": 2}] * 2 + [None] * 5
    errors = [reply.error and reply.error.split(":")[0] for reply in replies]
    assert errors[:6] == [
        None,
        None,
        "TimeoutError",
        "OSError",
        "JSONDecodeError",
        "ValueError",
    ]
    assert replies[4].envelope == '{"content":['


def test_client_receives_schema_and_limits():
    requests = []
    run_prompts(
        requests.append,
        ["prompt"],
        CallLimits(timeout_seconds=7, max_tokens=99, attempts=1),
    )
    assert requests == [("prompt", prompts.LENGTH_REPLY_SCHEMA, 99, 7, 1)]


def test_calls_run_concurrently_up_to_limit():
    in_flight, in_flight_counts = set(), []

    async def client(request):
        in_flight.add(request.prompt)
        in_flight_counts.append(len(in_flight))
        await asyncio.sleep(0.01)
        in_flight.remove(request.prompt)
        return offline.envelope({"length": int(request.prompt)})

    replies = run_prompts(
        client, [str(n) for n in range(20)], CallLimits(concurrency=3)
    )
    assert [reply.value["length"] for reply in replies] == list(range(20))
    assert max(in_flight_counts) == 3


@pytest.mark.parametrize(
    "entry",
    [
        {"id": True, "product": "SKY", "sentimentScore": 1},
        {"id": 1, "product": 7, "sentimentScore": 1},
        {"id": 1, "product": "SKY"},
        {"id": 1, "product": "SKY", "sentimentScore": 1, "note": ""},
        None,
    ],
)
def test_validate_rejects_schema_violations(entry):
    schema = prompts.SCORING_REPLY_SCHEMA
    validate([{"id": 1, "product": "SKY", "sentimentScore": 1}], schema)
    with pytest.raises(ValueError, match=r"reply\[0\]"):
        validate([entry], schema)


def test_validate_rejects_invalid_enum_value():
    with pytest.raises(ValueError, match="not an allowed value"):
        validate(
            [{"id": 1, "product": "", "sentiment": "FINE", "body": ""}],
            prompts.WRITING_REPLY_SCHEMA,
        )


def test_infer_returns_one_reply_per_row_for_prompt_only_input(spark):
    prompts_df = spark.range(3).select(
        repeat(lit("x"), col("id").cast("int") * 7).alias("prompt")
    )
    replies = infer(prompts_df, offline.FLAKY_MODEL, prompts.LENGTH_REPLY_SCHEMA)
    assert values(replies, "attempts") == [3, 2, 2]


def measure_peak_memory_growth(spark, run_inference):
    """Return a task's peak memory growth, in bytes, over 60 MB each of prompts and replies."""

    async def echo(request):
        # Arrow lazily imports modules for its first array; exclude those from the measurement.
        pa.array([0])
        tracemalloc.start()
        allocated_bytes, _ = tracemalloc.get_traced_memory()
        if request.prompt.startswith("599 "):
            tracemalloc.stop()
        return offline.envelope({"held": allocated_bytes, "echo": request.prompt})

    ids_df = spark.newSession().range(600, numPartitions=1)
    prompts_df = ids_df.select(
        rpad(col("id").cast("string"), 100_000, " ").alias("prompt")
    )
    memory_df = run_inference(prompts_df, Model(lambda: echo)).select(
        answer_field("held").cast("long").alias("held")
    )
    reply_count, peak_bytes = memory_df.agg(count("held"), F.max("held")).first()
    assert reply_count == 600
    return peak_bytes


def test_infer_bounds_task_memory_for_large_payloads(spark):
    assert (
        measure_peak_memory_growth(spark, lambda df, model: infer(df, model, {})) < 40e6
    )


def test_run_dialogues_bounds_task_memory_for_large_payloads(spark):
    async def dialogue(connection, row):
        return [(await connection.ask(row["prompt"]))._asdict()]

    def run_inference(df, model):
        return run_dialogues(df, model, {}, dialogue, REPLY_SCHEMA)

    assert measure_peak_memory_growth(spark, run_inference) < 40e6


@pytest.mark.together
def test_rerun_reuses_stored_replies(spark, store, tmp_path):
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def client(request):
        (calls_dir / uuid.uuid4().hex).touch()
        return offline.envelope({"length": 1})

    archive = write_archive(tmp_path / "archive", reviews=[review(n) for n in range(5)])
    for _ in range(2):
        replies = model_inference(spark, archive, store.folder, Model(lambda: client))
        assert values(replies, "reply_length") == values(replies, "attempts") == [1] * 5
    assert len(list(calls_dir.iterdir())) == 5


def test_crash_recovery_repeats_calls_only_for_incomplete_bucket(
    spark, store, tmp_path, monkeypatch
):
    calls_dir = tmp_path / "calls"
    original_write = Folder.write
    calls_dir.mkdir()

    def client(request):
        (calls_dir / uuid.uuid4().hex).touch()
        return offline.envelope({"length": 1})

    def failing_write(folder, name, writer):
        if name.endswith("-2-of-4"):
            writer.save(str(tmp_path / "lost"))
            raise OSError("injected crash")
        original_write(folder, name, writer)

    archive = write_archive(
        tmp_path / "archive", reviews=[review(n) for n in range(40)]
    )
    model = Model(lambda: client, CallLimits(calls_per_save=10))
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Folder, "write", failing_write)
        model_inference(spark, archive, store.folder, model)
    replies = model_inference(spark, archive, store.folder, model)
    assert sorted(values(replies, "review_id")) == list(range(40))
    assert (
        len(list(calls_dir.iterdir()))
        == 40 + spark.read.parquet(str(tmp_path / "lost")).count()
    )


def test_prompts_are_shuffled_once_across_multiple_writes(spark, tmp_path):
    archive = write_archive(tmp_path, reviews=[review(n) for n in range(800)])
    model = Model(lambda: offline.flaky_length, CallLimits(calls_per_save=200))
    stages = collect_stage_metrics(
        spark, lambda: model_inference(spark, archive, model=model)
    )
    write_stages = stages[-4:]
    assert sum(stage.outputRecords() for stage in write_stages) == 800
    assert {stage.numTasks() for stage in write_stages} == {
        spark.sparkContext.defaultParallelism
    }
    assert sum(stage.shuffleWriteRecords() > 100 for stage in stages) == 1


def test_timeout_is_scheduled_only_for_suspended_calls(monkeypatch):
    timers = []
    original_call_at = asyncio.BaseEventLoop.call_at

    def spy_call_at(*args, **kwargs):
        timers.append(original_call_at(*args, **kwargs))
        return timers[-1]

    async def client(request):
        if request.prompt == "hangs":
            await asyncio.Event().wait()
        return offline.envelope({"length": 1})

    monkeypatch.setattr(asyncio.BaseEventLoop, "call_at", spy_call_at)
    replies = run_prompts(client, ["hangs", *["fine"] * 10])
    assert [reply.error for reply in replies] == ["TimeoutError: ", *[None] * 10]
    assert len(timers) == FAST_LIMITS.attempts


def test_resolves_products_by_code_then_title_then_alias(spark):
    products = [
        {"product": "A", "title": "Sky Racer", "spellings": ["sky racer 2", "b 2"]},
        {"product": "B_2", "title": "Sky Racer 2"},
        {"product": "B-2", "title": "Été"},
    ]
    expected = {"B_2": "B_2", "b 2": "B-2", "SKY-RACER 2!": "B_2", "the sky racer": "A"}
    expected |= {"ÉTÉ": "B-2", "Unlisted": "Unlisted", None: None}
    entries = spark.createDataFrame(
        [(name, name) for name in expected], "said STRING, product STRING"
    )
    resolved = resolve_products(entries, make_df(spark, schemas.PRODUCTS, products))
    assert dict(values(resolved)) == expected


@pytest.mark.parametrize("query", [hosted_model_scoring, live_model_stream])
def test_unused_products_do_not_affect_scores(
    spark, awkward, tmp_path, side_by_side, query
):
    tables = awkward_archive.generate_tables(seed=1)
    tables["products"] = tables["products"] + [
        {"product": f"UNUSED_{n}", "title": f"Unused {n}"} for n in range(50_000)
    ]
    larger_archive = write_archive(tmp_path, **tables)

    def check(query):
        expected = query(spark, awkward)
        assert not expected.dropna().isEmpty()
        assert_same_rows(query(spark, larger_archive), expected)

    side_by_side(check)


@pytest.mark.together
def test_scoring_handles_missing_invalid_duplicate_and_failed_replies(spark, store):
    def client(request):
        ids = [review["id"] for review in json.loads(request.prompt)]
        if 5 in ids:
            raise OSError("down")
        predictions = [
            (99, "SKY", 50),
            (3, "SKY", 0),
            (2, "NOPE", 50),
            (1, "SKY", 70),
            (1, "SKY", 700),
        ]
        fields = "id", "product", "sentimentScore"
        return offline.envelope(
            [dict(zip(fields, prediction)) for prediction in predictions]
        )

    reviews = make_df(spark, schemas.REVIEWS, [review(n) for n in range(1, 6)])
    model = Model(lambda: client, FAST_LIMITS)
    batching = Batching(reviews_per_request=4)
    products = catalogue(spark, "SKY")
    scored = score_reviews(
        store, reviews, products, model, "run", batching, "{REVIEWS}"
    )
    assert values(scored.orderBy("review_id")) == [
        (1, "SKY", 70, "accepted"),
        (2, None, None, "unknown_product"),
        (3, None, None, "bad_score"),
        (4, None, None, "omitted"),
        (5, None, None, "no_reply"),
    ]


@pytest.mark.together
def test_offline_scorer_agrees_with_held_out_labels_and_products(spark, sample):
    reviews = load(spark, sample, "reviews").withColumnRenamed("product", "submitted")
    scored = hosted_model_scoring(spark, sample).join(reviews, "review_id")
    assert scored.count() == reviews.count()
    accepted = scored.filter("status = 'accepted'")
    assert accepted.filter("product = submitted").count() > 0.9 * accepted.count() > 0
    mean_scores = dict(
        values(accepted.groupBy("sentiment").agg(avg("sentiment_score")))
    )
    assert mean_scores["NEGATIVE"] < mean_scores["NEUTRAL"] < mean_scores["POSITIVE"]
