"""Summarise the complaints in the reviews that triggered an alert.

A *summariser* takes alerts with their ``bodies``, and optionally each product's ``last_summary``
from before those alerts. It adds the request columns (``previous_summary``, ``prompt``), the
``summary`` and a ``summarised`` flag. A failure never blocks an alert, and the next request uses
the last successful summary as context.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from functools import partial
from typing import Any, Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    max_by,
    nullif,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)

from plaudit import schemas
from plaudit.folders import Folder
from plaudit.functions import strict_json
from plaudit.functions.numbers import floor_div
from plaudit.functions.text import fill_template, fill_text, words
from plaudit.models import prompts
from plaudit.models.inference import ModelConnection, Model, run_dialogues
from plaudit.plans.ordered import in_order, running_max
from plaudit.plans.shapes import (
    broadcast_lookup_if_small,
    broadcast_if_small,
    with_columns_evaluated_once,
    first_per_key,
    spread,
)
from plaudit.plans.shared_storage import checkpointed, materialised, get_working_folder
from plaudit.schemas import LONG, STRING

# Placeholders for a failed summary and for a request with no previous summary.
FAILED_SUMMARY = "LLM summary failed"
NO_PREVIOUS_SUMMARY = "None"

ALERT_KEY = ["product", "alert_seq"]

_LAST_SUMMARY_SCHEMA = schemas.build_schema(
    product=STRING, last_summary=STRING, optional={"last_summary"}
)
_EXCHANGE_SCHEMA = schemas.build_schema(
    product=STRING,
    alert_seq=LONG,
    previous=STRING,
    answer=STRING,
    optional={"previous", "answer"},
)


class Summariser(Protocol):
    def __call__(
        self, alerts: DataFrame, last_summaries: DataFrame | None = None
    ) -> DataFrame: ...


def get_alert_reviews(alerts: DataFrame, log: DataFrame) -> DataFrame:
    """Return one row per review in each alert's window, with the review's ``seq`` and ``body``."""
    review_keys = alerts.select(*ALERT_KEY, explode("window_seqs").alias("seq"))
    return log.select("seq", "body").join(broadcast_if_small(review_keys), "seq")


def with_bodies(alerts: DataFrame, log: DataFrame) -> DataFrame:
    """Add ``bodies``, the ordered review texts in each alert's window, which the detector omits."""
    alerts = checkpointed(alerts)
    sorted_bodies = sort_array(collect_list(struct("seq", "body")))["body"]
    alert_bodies = (
        get_alert_reviews(alerts, log)
        .groupBy(*ALERT_KEY)
        .agg(sorted_bodies.alias("bodies"))
    )
    return materialised(alerts.join(alert_bodies, ALERT_KEY))


def extract_complaint_terms(
    alerts: DataFrame, log: DataFrame, lexicon: DataFrame, terms_per_alert: int = 5
) -> DataFrame:
    """Return each alert's most mentioned negative terms, flagging those new to the product's alerts."""
    negative_terms = lexicon.filter(col("polarity") < 0).select(
        lower("term").alias("term")
    )
    terms = get_alert_reviews(alerts, log).select(
        *ALERT_KEY, explode(array_distinct(words("body"))).alias("term")
    )
    mentions = terms.join(
        broadcast_lookup_if_small(negative_terms), "term", "left_semi"
    ).groupBy(*ALERT_KEY, "term")
    mentions = mentions.agg(count("*").cast("int").alias("mentions"))
    rank = row_number().over(
        Window.partitionBy(*ALERT_KEY).orderBy(desc("mentions"), "term")
    )
    top_terms = checkpointed(
        mentions.withColumn("place", rank).filter(col("place") <= terms_per_alert)
    )
    first_seen = top_terms.groupBy("product", "term").agg(
        F.min("alert_seq").alias("debut")
    )
    is_new = col("alert_seq") == col("debut")
    return top_terms.join(broadcast_if_small(first_seen), ["product", "term"]).select(
        *ALERT_KEY, "place", "term", "mentions", is_new.alias("is_new")
    )


@dataclass(frozen=True)
class RecordedSummaries:
    """Summarises a product's n-th alert using the first parseable reply recorded for request n."""

    replies: DataFrame
    template: str = prompts.SUMMARY_PROMPT

    def __call__(
        self, alerts: DataFrame, last_summaries: DataFrame | None = None
    ) -> DataFrame:
        strict_json.allow_duplicate_keys(alerts.sparkSession)
        replies = spread(self.replies).withColumnRenamed("request_no", "alert_seq")
        replies = replies.join(alerts, ALERT_KEY, "left_semi")
        texts = with_columns_evaluated_once(
            replies, text=strict_json.extract_reply_text(col("envelope"))
        )
        parsed_reply = strict_json.parse_object(col("text"), ["summary"])
        valid_replies = with_columns_evaluated_once(texts, reply=parsed_reply).filter(
            isnotnull("reply")
        )
        answer = coalesce(
            strict_json.strict_cast(col("reply.summary"), "string"), lit("")
        )
        answers = valid_replies.select(*ALERT_KEY, "reply_id", answer.alias("answer"))

        exchanges = _with_previous_answer(
            alerts, first_per_key(answers, ALERT_KEY, "reply_id")
        )
        if last_summaries is not None:
            joined = exchanges.join(last_summaries, "product", "left")
            exchanges = joined.withColumn(
                "previous", coalesce("previous", "last_summary")
            )
        return _join_summaries(alerts, exchanges, self.template)


@dataclass(frozen=True)
class ModelSummaries:
    """Summarises alerts with a model, in parallel across products and sequentially within each.

    Alerts are processed in batches (waves) of ``alerts_per_wave`` per product. Each batch is saved
    before the next starts, which bounds both task size and the calls retried after executor loss.
    """

    model: Model
    template: str = prompts.SUMMARY_PROMPT
    alerts_per_wave: int = 500

    def __call__(
        self, alerts: DataFrame, last_summaries: DataFrame | None = None
    ) -> DataFrame:
        spark = alerts.sparkSession
        first_seqs = alerts.groupBy("product").agg(F.min("alert_seq").alias("first"))
        batch_col = floor_div(
            col("alert_seq") - col("first"), self.alerts_per_wave
        ).alias("wave")
        alert_col = struct("alert_seq", "bodies").alias("alert")
        queue = alerts.join(broadcast_if_small(first_seqs), "product").select(
            "product", batch_col, alert_col
        )
        queue = materialised(queue, partition_by="wave")
        last_batch_id = queue.agg(coalesce(F.max("wave"), lit(-1))).first()[0]

        output_dir = Folder(spark, get_working_folder(spark).child(uuid.uuid4().hex))
        output_dir.create()
        reader = spark.read.schema(_EXCHANGE_SCHEMA).option("recursiveFileLookup", True)
        prior_summaries = last_summaries or schemas.empty(spark, _LAST_SUMMARY_SCHEMA)
        prior_summaries = prior_summaries.withColumn("alert_seq", lit(0))
        for batch_id in range(last_batch_id + 1):
            exchanges = self._ask_wave(
                queue.filter(col("wave") == batch_id), prior_summaries
            )
            output_dir.write(str(batch_id), exchanges.write.format("parquet"))
            last_summary = coalesce("answer", "previous").alias("last_summary")
            prior_summaries = reader.parquet(output_dir.child(str(batch_id))).select(
                *ALERT_KEY, last_summary
            )
        return _join_summaries(alerts, reader.parquet(output_dir.path), self.template)

    def _ask_wave(self, pending: DataFrame, prior_summaries: DataFrame) -> DataFrame:
        # The rows are tiny but their model calls are expensive, so AQE must not coalesce partitions.
        num_partitions = pending.sparkSession.sparkContext.defaultParallelism
        combined = pending.unionByName(
            prior_summaries, allowMissingColumns=True
        ).repartition(num_partitions, "product")
        batches = combined.groupBy("product").agg(
            sort_array(collect_list("alert")).alias("alerts"),
            max_by("last_summary", "alert_seq").alias("last_summary"),
        )
        dialogue = partial(_summarise_sequentially, self.template)
        return run_dialogues(
            batches,
            self.model,
            prompts.SUMMARY_REPLY_SCHEMA,
            dialogue,
            _EXCHANGE_SCHEMA,
        )


def _with_previous_answer(alerts: DataFrame, answers: DataFrame) -> DataFrame:
    """Return each alert's ``answer`` and, as ``previous``, the latest answer preceding it.

    Requests and answers are unioned into one sequence. A request has a null ``reply_id``, so it
    sorts just before its own answer and its running maximum covers only earlier answers.
    """
    turns = alerts.select(*ALERT_KEY).unionByName(answers, allowMissingColumns=True)
    is_request = isnull("reply_id")
    latest_answer = running_max(when(~is_request, struct("alert_seq", "answer")))
    ordered_turns = in_order(
        turns, ["product"], ["alert_seq", "reply_id"], newest=latest_answer
    )
    return ordered_turns.groupBy(*ALERT_KEY).agg(
        F.max(when(is_request, col("newest.answer"))).alias("previous"),
        F.max("answer").alias("answer"),
    )


def _join_summaries(
    alerts: DataFrame, exchanges: DataFrame, template: str
) -> DataFrame:
    previous = coalesce(nullif("previous", lit("")), lit(NO_PREVIOUS_SUMMARY))
    return alerts.join(exchanges, ALERT_KEY).select(
        *alerts.columns,
        previous.alias("previous_summary"),
        fill_template(template, BODIES=to_json("bodies"), LAST_SUMMARY=previous).alias(
            "prompt"
        ),
        coalesce("answer", lit(FAILED_SUMMARY)).alias("summary"),
        isnotnull("answer").alias("summarised"),
    )


async def _summarise_sequentially(
    template: str, caller: ModelConnection, wave: dict[str, Any]
) -> list[dict]:
    previous, exchanges = wave["last_summary"], []
    for alert in wave["alerts"]:
        bodies = json.dumps(alert["bodies"], ensure_ascii=False, separators=(",", ":"))
        prompt = fill_text(
            template, BODIES=bodies, LAST_SUMMARY=previous or NO_PREVIOUS_SUMMARY
        )
        reply = await caller.ask(prompt)
        answer = None if reply.error else reply.value["summary"]
        key = {"product": wave["product"], "alert_seq": alert["alert_seq"]}
        exchanges.append({**key, "previous": previous, "answer": answer})
        previous = previous if answer is None else answer
    return exchanges
