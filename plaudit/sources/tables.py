"""Parquet tables with atomic, idempotent loads that are safe to retry after any failure.

Each load is a regular Spark write to a new numbered subfolder. It is committed once Spark writes
the ``_SUCCESS`` marker, so a failed load leaves the table unchanged. Each load has a label, such as
a micro-batch ID, and is skipped if the table already has that label. Reading a keyed table returns
the latest row per key. A table supports only one writer at a time.

Small loads are compacted as they accumulate, so the number to read stays roughly constant. Loads
replaced by compaction are deleted after an hour if this process wrote them, and otherwise are only
reported as obsolete.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Container, Sequence
from dataclasses import dataclass
from datetime import date
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructField, StructType

from plaudit import schemas
from plaudit.folders import Folder
from plaudit.functions.times import utc_date
from plaudit.plans.shapes import latest_per_key
from plaudit.plans.shared_storage import mark_materialized

COMPACTION_CHECK_LOADS = 16
READER_GRACE_SECONDS = 3_600

# Streaming label prefixes. A stream only retries its last load, so compaction drops older labels.
BATCH_LABEL, IDLE_LABEL = "batch-", "idle-"
REMEMBERED_STREAM_LABELS = 10_000

_CHANGES = "changes"
_SNAPSHOT = "snapshot"
_EMPTY = "empty"
_MERGED = "merged"
_LOAD_NAME = re.compile(
    rf"(\d{{10}})\.({_CHANGES}|{_SNAPSHOT}|{_EMPTY}|{_MERGED})\.([\w-]+)"
)
_LOAD_NO = "_load_no"
_DAY = "day"
_LABELS = "_LABELS"
_PACKED = "_packed"


@dataclass(frozen=True)
class TableSpec:
    """A table definition. Upserts never update the ``insert_only`` columns of an existing row.

    ``hidden`` columns are stored if a load includes them, and read only on request. Compacted loads
    are partitioned by the UTC date of the ``dated_by`` column.
    """

    name: str
    schema: StructType
    key: str | None = None
    insert_only: tuple[str, ...] = ()
    hidden: tuple[StructField, ...] = ()
    dated_by: str | None = None


class _Load(NamedTuple):
    """A load's subfolder. A compacted load replaces loads ``first`` through ``number``."""

    number: int
    kind: str
    label: str

    @property
    def name(self) -> str:
        return f"{self.number:010d}.{self.kind}.{self.label}"

    @property
    def first(self) -> int:
        return (
            int(self.label.partition("-")[0]) if self.kind == _MERGED else self.number
        )


def new_label() -> str:
    return uuid.uuid4().hex


class ParquetTable:
    """A Parquet table stored in the ``spec.name`` subfolder of ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec
        self._folder = Folder(spark, f"{folder}/{spec.name}")
        self._stored = StructType(
            [*spec.schema, *spec.hidden, StructField(_LOAD_NO, schemas.LONG)]
        )
        self._finished: set[_Load] = set()
        self._obsolete_since: dict[_Load, float] = {}
        self._numbers_in = lru_cache(self._read_numbers)

    def exists(self) -> bool:
        return bool(self._loads())

    def create(self) -> None:
        """Create the table if it does not exist."""
        if not self.exists():
            self._write(
                schemas.empty(self.spark, self.spec.schema), _EMPTY, new_label()
            )

    def append(self, rows: DataFrame, label: str) -> DataFrame:
        """Append rows to a table without a key and return the load as stored."""
        if self.spec.key is not None:
            raise ValueError(f"{self.spec.name} has a key; upsert into it")
        return self._write(rows, _CHANGES, label)

    def upsert(
        self, rows: DataFrame, label: str, order: str | None = None
    ) -> DataFrame:
        """Upsert rows by key and return the load as stored.

        If ``rows`` may contain duplicate keys, pass an ``order`` column to deduplicate them. The
        row with the highest value in that column is kept.
        """
        if self.spec.key is None:
            raise ValueError(f"{self.spec.name} has no key; append to it")
        if order is not None:
            rows = self._winners(rows, order)
        return self._write(rows, _CHANGES, label)

    def replace(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as stored."""
        return self._write(rows, _SNAPSHOT, label or new_label())

    def read(self, before: str | None = None, hidden: bool = False) -> DataFrame:
        """Read a snapshot of the table. Later loads do not affect the returned DataFrame.

        ``before`` excludes the load with that label and all later loads, so a retry starts from the
        same state as the first attempt. It has no effect once that load has been compacted.
        """
        loads = self._loads()
        labels = [load.label for load in loads]
        df = self._content(loads[: labels.index(before)] if before in labels else loads)
        return df.select(self._stored.names[:-1] if hidden else self.spec.schema.names)

    def read_as_of(self, labels: Container[str]) -> DataFrame:
        """Read the table as of the loads in ``labels``, ignoring later writes."""
        return self._content(self._loads(labels)).select(self.spec.schema.names)

    def read_load(self, *labels: str) -> DataFrame:
        """Read the rows written under these labels, except those since dropped by compaction."""
        loads = [
            load for load in self._loads() if self._numbers_in(load).keys() & labels
        ]
        df = self._scan(loads)
        if any(load.kind == _MERGED for load in loads):
            df = df.filter(col(_LOAD_NO).isin(*map(self.numbers().get, labels)))
        return mark_materialized(df.select(self.spec.schema.names))

    def read_range(self, after: int, through: int) -> DataFrame:
        """Read the rows appended by loads numbered in the range ``(after, through]``."""
        loads = [
            load
            for load in self._loads()
            if load.number > after and load.first <= through
        ]
        df = self._scan(loads).filter(col(_LOAD_NO).between(after + 1, through))
        return mark_materialized(df.select(self.spec.schema.names))

    def read_day(self, day: date) -> DataFrame:
        """Read one UTC day by the ``dated_by`` column, pruning partitions of compacted loads."""
        paths = [
            f"{load.name}/{_DAY}={day}" if load.kind == _MERGED else load.name
            for load in _get_active_loads(self._loads())
        ]
        df = self._files(list(filter(self._folder.holds, paths)))
        return df.filter(utc_date(self.spec.dated_by) == day).select(
            self.spec.schema.names
        )

    def numbers(self) -> dict[str, int]:
        """Return a mapping from label to load number, oldest first."""
        return dict(
            entry for load in self._loads() for entry in self._numbers_in(load).items()
        )

    def labels(self) -> list[str]:
        return list(self.numbers())

    def last_label(self) -> str | None:
        return next(reversed(self.numbers()), None)

    def compact(self) -> None:
        """Compact all loads into one, dropping superseded rows."""
        loads = [load for load in self._loads() if load.kind != _EMPTY]
        if [load.kind for load in loads] not in ([], [_MERGED]):
            self._merge(loads)

    def free(self, grace_seconds: float = 0) -> None:
        """Delete loads written by this process that have been obsolete for ``grace_seconds``."""
        now = time.monotonic()
        previous = self._obsolete_since
        self._obsolete_since = {
            load: previous.get(load, now) for load in self._obsolete()
        }
        for load, since in self._obsolete_since.items():
            if now - since >= grace_seconds and self._folder.remove_own(load.name):
                self._finished.discard(load)

    def obsolete_paths(self) -> list[str]:
        """Return the paths of failed loads and loads replaced by compaction.

        A retention job may delete them while no other job is running.
        """
        return [self._folder.child(load.name) for load in self._obsolete()]

    def _attempts(self) -> list[_Load]:
        """List all load attempts, ordering each compacted load after the loads it replaces."""
        matches = filter(None, map(_LOAD_NAME.fullmatch, self._folder.names()))
        attempts = (_Load(int(match[1]), match[2], match[3]) for match in matches)
        return sorted(
            attempts, key=lambda load: (load.number, load.kind == _MERGED, -load.first)
        )

    def _loads(self, labels: Container[str] | None = None) -> list[_Load]:
        """List the committed loads that compaction has not replaced, oldest first."""
        loads: list[_Load] = []
        for load in reversed(self._attempts()):
            if (loads and load.number >= loads[-1].first) or not self._is_finished(
                load
            ):
                continue
            if labels is None or all(
                label in labels for label in self._numbers_in(load)
            ):
                loads.append(load)
                if load.kind == _EMPTY:
                    break
        return loads[::-1]

    def _obsolete(self) -> list[_Load]:
        return sorted(set(self._attempts()) - set(self._loads()))

    def _is_finished(self, load: _Load) -> bool:
        if load not in self._finished and self._folder.is_finished(load.name):
            if load.kind != _MERGED or self._folder.holds(f"{load.name}/{_LABELS}"):
                self._finished.add(load)
        return load in self._finished

    def _read_numbers(self, load: _Load) -> dict[str, int]:
        if load.kind != _MERGED:
            return {} if load.kind == _EMPTY else {load.label: load.number}
        lines = self._folder.read_text(f"{load.name}/{_LABELS}").splitlines()
        return {label: int(number) for label, number in map(str.split, lines)}

    def _content(self, loads: Sequence[_Load]) -> DataFrame:
        loads = _get_active_loads(loads)
        key = self.spec.key
        if key is None or len(loads) <= 1:
            return self._scan(loads)
        if self.spec.insert_only:
            return self._newest(loads)
        # The first load is usually by far the largest. An anti join avoids shuffling it when there
        # are few changes.
        changes_df = self._scan(loads[1:])
        unchanged_df = self._scan(loads[:1]).join(changes_df, key, "left_anti")
        return (changes_df if len(loads) == 2 else self._newest(loads[1:])).unionByName(
            unchanged_df
        )

    def _newest(self, loads: Sequence[_Load]) -> DataFrame:
        return latest_per_key(
            self._scan(loads), [self.spec.key], _LOAD_NO, self.spec.insert_only
        )

    def _winners(self, rows: DataFrame, order: str) -> DataFrame:
        """Deduplicate by key, keeping the latest row by ``order``.

        All columns are written, so the value columns are selected together as a single struct.
        """
        flat_columns = list(
            dict.fromkeys([self.spec.key, order, *self.spec.insert_only])
        )
        value_columns = [
            column.name
            for column in self._written(rows)
            if column.name not in flat_columns
        ]
        packed_df = rows.select(*flat_columns, struct(*value_columns).alias(_PACKED))
        latest_df = latest_per_key(
            packed_df, [self.spec.key], order, self.spec.insert_only
        )
        return latest_df.select(*flat_columns, f"{_PACKED}.*")

    def _scan(self, loads: Sequence[_Load]) -> DataFrame:
        return self._files([load.name for load in loads])

    def _files(self, names: Sequence[str]) -> DataFrame:
        if not names:
            return schemas.empty(self.spark, self._stored)
        reader = self.spark.read.schema(self._stored).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*map(self._folder.child, names))

    def _write(self, rows: DataFrame, kind: str, label: str) -> DataFrame:
        if not any(label in self._numbers_in(load) for load in self._loads()):
            load = _Load(
                1 + max((attempt.number for attempt in self._attempts()), default=0),
                kind,
                label,
            )
            if not _LOAD_NAME.fullmatch(load.name):
                raise ValueError(
                    f"a label consists of letters, digits, '_' and '-', got {label!r}"
                )
            self._merge_small_loads()
            column_exprs = map(self._checked, self._written(rows))
            load_df = rows.selectExpr(*column_exprs, f"{load.number}L AS {_LOAD_NO}")
            self._folder.write(load.name, _create_parquet_writer(load_df))
        return self.read_load(label)

    def _written(self, rows: DataFrame) -> list[StructField]:
        hidden_columns = [
            column for column in self.spec.hidden if column.name in rows.columns
        ]
        return [*self.spec.schema, *hidden_columns]

    def _checked(self, column: StructField) -> str:
        expr = f"CAST(`{column.name}` AS {column.dataType.simpleString()})"
        if not column.nullable:
            expr = f"coalesce({expr}, raise_error('{self.spec.name}.{column.name} is required'))"
        return f"{expr} AS `{column.name}`"

    def _merge_small_loads(self) -> None:
        """Compact small loads once enough have accumulated.

        To limit write amplification, compacted data is only rewritten together with at least as
        many bytes of newer data. The latest load is excluded because it may still be retried.
        """
        loads = [load for load in self._loads()[:-1] if load.kind != _EMPTY]
        kinds = [load.kind for load in loads]
        if len(loads) - kinds.count(_MERGED) < COMPACTION_CHECK_LOADS:
            return
        sizes = [self._folder.bytes_in(load.name) for load in loads]
        start = 0
        while kinds[start] == _MERGED and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        self._merge(loads if _SNAPSHOT in kinds else loads[start:])
        self.free(READER_GRACE_SECONDS)

    def _merge(self, loads: Sequence[_Load]) -> None:
        merged_load = _Load(
            loads[-1].number, _MERGED, f"{loads[0].first}-{new_label()}"
        )
        partition_columns = (
            {_DAY: utc_date(self.spec.dated_by)} if self.spec.dated_by else {}
        )
        df = (
            self._content(loads)
            .withColumns(partition_columns)
            .hint("rebalance", *partition_columns)
        )
        self._folder.write(
            merged_load.name, _create_parquet_writer(df).partitionBy(*partition_columns)
        )

        entries = [entry for load in loads for entry in self._numbers_in(load).items()]
        older = entries[:-REMEMBERED_STREAM_LABELS]
        recent = entries[-REMEMBERED_STREAM_LABELS:]
        retained = [
            entry
            for entry in older
            if not entry[0].startswith((BATCH_LABEL, IDLE_LABEL))
        ]
        lines = (f"{label} {number}\n" for label, number in retained + recent)
        self._folder.write_text(f"{merged_load.name}/{_LABELS}", "".join(lines))


def _create_parquet_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.format("parquet").option("compression", "zstd")


def _get_active_loads(loads: Sequence[_Load]) -> list[_Load]:
    """Return the latest snapshot, if any, and the incremental loads after it."""
    start = max(
        (i for i, load in enumerate(loads) if load.kind == _SNAPSHOT), default=0
    )
    return [load for load in loads[start:] if load.kind != _EMPTY]
