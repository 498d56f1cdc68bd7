"""Running a caller-supplied model client over a table, with time limits and retries.

A client is any function, plain or ``async``, from a ``Request`` to the model's reply envelope:
JSON whose ``content[0].text`` holds the answer, itself JSON. A failure becomes a row with an
``error``; it never fails the job or touches another prompt.

Calls cost money and need not repeat their answers, so write the result to a table, or checkpoint
it, before anything reads it twice.
"""

from __future__ import annotations

import asyncio
import inspect
import json
import sys
from collections.abc import Awaitable, Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get_json_object, isnull, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plaudit import schemas
from plaudit.models.prompts import JsonSchema
from plaudit.plans.shapes import limit_arrow_batch_size
from plaudit.schemas import INT, STRING
from plaudit.settings import CallLimits

REPLY_SCHEMA = schemas.build_schema(
    attempts=INT, envelope=STRING, error=STRING, optional={"envelope", "error"}
)

_JSON_TYPES = {
    dict: {"object"},
    list: {"array"},
    str: {"string"},
    int: {"integer", "number"},
    float: {"number"},
    bool: {"boolean"},
    type(None): {"null"},
}
_ALL_JSON_TYPES = ("object", "array", "string", "integer", "number", "boolean", "null")


class Request(NamedTuple):
    prompt: str
    reply_schema: JsonSchema
    max_tokens: int
    timeout_seconds: float
    attempt: int


class Reply(NamedTuple):
    """After an ``error``, ``envelope`` is the last reply, however bad, and ``value`` is None."""

    attempts: int
    envelope: str | None
    error: str | None
    value: Any = None


Client = Callable[[Request], str | Awaitable[str]]


@dataclass(frozen=True)
class Model:
    """``connect`` is called once per task, so a client and its credentials are never serialised.

    Give it a new ``version`` when its stored replies to an archive should no longer be reused.
    """

    connect: Callable[[], Client]
    limits: CallLimits = CallLimits()
    version: str = ""

    @property
    def identity(self) -> tuple[str, ...]:
        origin = (
            getattr(self.connect, part, "") for part in ("__module__", "__qualname__")
        )
        return *origin, self.version


def infer(
    prompts: DataFrame,
    model: Model,
    reply_schema: JsonSchema,
    accept: JsonSchema | None = None,
) -> DataFrame:
    """Send each row's ``prompt`` to the model and replace it by the ``REPLY`` columns.

    A reply that breaks ``reply_schema``, or the looser schema ``accept`` if one is given, counts
    as a failed attempt. A task holds a few megabytes of prompts, and their replies, at a time.
    """
    limit_arrow_batch_size(prompts.sparkSession)
    kept = StructType([column for column in prompts.schema if column.name != "prompt"])

    def call_model(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ModelConnection(model, reply_schema, accept) as caller:
            for batch in batches:
                replies = caller.run_all(caller.ask, batch["prompt"].to_pylist())
                answered = batch.drop_columns("prompt")
                columns = dict(zip(answered.schema.names, answered.columns))
                for column in to_arrow_schema(REPLY_SCHEMA):
                    values = [getattr(reply, column.name) for reply in replies]
                    columns[column.name] = pa.array(values, column.type)
                yield pa.record_batch(columns)

    return prompts.mapInArrow(call_model, schemas.concat_schemas(kept, REPLY_SCHEMA))


def answer_field(name: str) -> Column:
    """A field of the answer in a row of ``REPLY`` columns, as text; null after an error."""
    answer = get_json_object("envelope", "$.content[0].text")
    return when(isnull("error"), get_json_object(answer, f"$.{name}"))


def run_dialogues(
    rows: DataFrame,
    model: Model,
    reply_schema: JsonSchema,
    dialogue: Callable[
        [ModelConnection, dict[str, Any]], Awaitable[list[dict[str, Any]]]
    ],
    schema: StructType,
) -> DataFrame:
    """Run a dialogue per row: several calls, each of which may depend on the earlier replies."""
    limit_arrow_batch_size(rows.sparkSession)

    def call_model(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ModelConnection(model, reply_schema) as caller:
            for batch in batches:
                results = caller.run_all(partial(dialogue, caller), batch.to_pylist())
                flat = [row for result in results for row in result]
                yield pa.RecordBatch.from_pylist(flat, to_arrow_schema(schema))

    return rows.mapInArrow(call_model, schema)


class ModelConnection:
    """A task's connection to the model."""

    def __init__(
        self, model: Model, reply_schema: JsonSchema, accept: JsonSchema | None = None
    ):
        self._client = model.connect()
        self._limits = model.limits
        self._reply_schema = reply_schema
        self._accept = reply_schema if accept is None else accept
        entry_points = self._client, self._client.__call__
        self._is_async = any(map(inspect.iscoroutinefunction, entry_points))
        self._loop = asyncio.new_event_loop()
        # Threads start on demand. One that hangs past its time limit must not take another's place.
        self._threads = ThreadPoolExecutor(max_workers=sys.maxsize)

    def __enter__(self) -> ModelConnection:
        return self

    def __exit__(self, *error: object) -> None:
        self._threads.shutdown(wait=False)
        self._loop.close()

    def run_all(
        self, work: Callable[[Any], Awaitable[Any]], items: Sequence[Any]
    ) -> list[Any]:
        """The results of the work on all items, with at most ``concurrency`` under way at once."""
        results = [None] * len(items)
        queue = enumerate(items)

        async def drain() -> None:
            for at, item in queue:
                results[at] = await work(item)

        async def drain_together() -> None:
            await asyncio.gather(*(drain() for _ in range(self._limits.concurrency)))

        self._loop.run_until_complete(drain_together())
        return results

    async def ask(self, prompt: str) -> Reply:
        limits, envelope, error = self._limits, None, None
        for attempt in range(1, limits.attempts + 1):
            if attempt > 1 and limits.backoff_seconds:
                await asyncio.sleep(limits.backoff_seconds * 2 ** (attempt - 2))
            request = Request(
                prompt,
                self._reply_schema,
                limits.max_tokens,
                limits.timeout_seconds,
                attempt,
            )
            try:
                call = self._send(request)
                if not call.done():
                    await asyncio.wait_for(call, limits.timeout_seconds)
                envelope = _sanitize_surrogates(call.result())
                value = json.loads(json.loads(envelope)["content"][0]["text"])
                validate(value, self._accept)
            except Exception as failure:
                error = _sanitize_surrogates(f"{type(failure).__name__}: {failure}")
            else:
                return Reply(attempt, envelope, None, value)
        return Reply(limits.attempts, envelope, error)

    def _send(self, request: Request) -> asyncio.Future[str]:
        """Start a call. One that ends without waiting costs no timer and no turn of the loop."""
        if self._is_async:
            return asyncio.Task(
                self._awaited(request), loop=self._loop, eager_start=True
            )
        return self._loop.run_in_executor(self._threads, self._client, request)

    async def _awaited(self, request: Request) -> str:
        return await self._client(request)


def validate(value: Any, schema: JsonSchema, path: str = "reply") -> None:
    """Check the JSON Schema keywords that structured model output uses; raise ``ValueError``."""
    kinds = schema.get("type", _ALL_JSON_TYPES)
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if type(value) not in _JSON_TYPES or _JSON_TYPES[type(value)].isdisjoint(kinds):
        raise ValueError(f"{path} is not of type {' or '.join(kinds)}")
    if "enum" in schema and value not in schema["enum"]:
        raise ValueError(f"{path} is not an allowed value")
    if isinstance(value, str) and value != _sanitize_surrogates(value):
        raise ValueError(f"{path} is not valid Unicode")
    if isinstance(value, list):
        for at, item in enumerate(value):
            validate(item, schema.get("items", {}), f"{path}[{at}]")
    if isinstance(value, dict):
        properties = schema.get("properties", {})
        if missing := set(schema.get("required", ())) - value.keys():
            raise ValueError(f"{path} lacks {sorted(missing)}")
        if schema.get("additionalProperties") is False and (
            extra := value.keys() - properties
        ):
            raise ValueError(f"{path} must not have {sorted(extra)}")
        for name in value.keys() & properties:
            validate(value[name], properties[name], f"{path}.{name}")


def _sanitize_surrogates(text: str) -> str:
    """The text without lone surrogates, which Arrow would refuse along with the whole batch."""
    return text.encode(errors="replace").decode()
