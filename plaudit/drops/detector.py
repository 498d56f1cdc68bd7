"""Run the drop detector over a scored log to produce alerts, decisions and final state."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    struct,
    timestamp_micros,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from plaudit import schemas
from plaudit.drops.blocks import (
    ENTRY_STATE_SCHEMA,
    REVIEW_SCHEMA,
    Block,
    BlockedLog,
    EntryStates,
)
from plaudit.drops.scan import Scan, State, drop_percentage
from plaudit.drops.settle import STATE, resolve_entry_states
from plaudit.functions.numbers import round2
from plaudit.schemas import BOOLEAN, DOUBLE, LONG, STRING
from plaudit.settings import DropRule

ALERT_COLUMNS = (
    "product",
    "alert_seq",
    "seq",
    "previous_average",
    "current_average",
    "drop_percentage",
    "severity",
    "alerted_at",
)
DECISIONS = ("warmup", "filling", "absorbed", "alert", "cooldown")
SEVERITIES = ("CRITICAL", "HIGH", "MEDIUM", "LOW")

# Sentinels in epoch microseconds, earlier and later than any possible review arrival time.
START_OF_TIME, END_OF_TIME = -(2**62), 2**62

INITIAL_STATE_SCHEMA = schemas.build_schema(
    product=STRING, state=STATE, window=ArrayType(REVIEW_SCHEMA)
)
RAW_ALERT_SCHEMA = schemas.build_schema(
    product=STRING,
    alert_seq=LONG,
    seq=LONG,
    reviewed_micros=LONG,
    baseline=DOUBLE,
    current=DOUBLE,
    idle=BOOLEAN,
)
_ALERT_CONTEXT_SCHEMA = schemas.build_schema(
    threshold=DOUBLE,
    review_no=LONG,
    window_seqs=ArrayType(LONG),
    cooldown_drops=ArrayType(DOUBLE),
    recheck_micros=LONG,
    optional={"recheck_micros"},
)
_DECISION_SCHEMA = schemas.build_schema(
    seq=LONG,
    product=STRING,
    decision=STRING,
    baseline_reviews=LONG,
    baseline=DOUBLE,
    drop_percentage=DOUBLE,
    optional={"baseline", "drop_percentage"},
)
_PROGRESS_SCHEMA = schemas.concat_schemas(
    RAW_ALERT_SCHEMA,
    schemas.build_schema(
        window_seqs=ArrayType(LONG), state=STATE, window=ArrayType(REVIEW_SCHEMA)
    ),
).toNullable()

Columns = dict[str, Any]


def severity(drop_pct: Column, rule: DropRule = DropRule()) -> Column:
    critical, high, medium, low = SEVERITIES
    return (
        when(drop_pct >= rule.critical_pct, critical)
        .when(drop_pct >= rule.high_pct, high)
        .when(drop_pct >= rule.medium_pct, medium)
        .otherwise(low)
    )


def initial_state() -> Column:
    return struct(*(lit(0).cast("long").alias(name) for name in State._fields))


class Detection:
    """One run of the detector over a log, per product in ``seq`` order.

    ``thresholds`` runs several independent detectors at once. To resume an earlier run, pass the
    final-state rows of its ``progress`` as ``openings``. ``now_micros`` enables idle checks wherever
    ``scored_at`` shows that a product has been inactive; ``END_OF_TIME`` forces an idle check after
    every product's last review.
    """

    def __init__(
        self,
        log: DataFrame,
        rule: DropRule = DropRule(),
        thresholds: Sequence[float] | None = None,
        openings: DataFrame | None = None,
        now_micros: int | None = None,
    ) -> None:
        self.rule = rule
        self._thresholds = [
            float(value) for value in thresholds or [rule.threshold_pct]
        ]
        self._blocks = BlockedLog(log, rule, openings, now_micros)
        self._entries = None
        if openings is not None or self._blocks.splits_products:
            self._entries = self._entry_states(
                openings or schemas.empty(log.sparkSession, INITIAL_STATE_SCHEMA)
            )

    def alerts(self) -> DataFrame:
        """Return one row per alert with ``ALERT_COLUMNS``, ``raised_by`` and context columns.

        ``window_seqs`` identifies the compared rows, ``cooldown_drops`` holds the drops that checks
        of the next ``window_size`` rows would have found, and ``rechecked_at`` is the timestamp of
        the row after those.
        """
        raw_alerts = self._scan(
            _emit_alerts_with_context,
            schemas.concat_schemas(RAW_ALERT_SCHEMA, _ALERT_CONTEXT_SCHEMA),
        )
        with_recheck_time = raw_alerts.withColumn(
            "rechecked_at", timestamp_micros("recheck_micros")
        )
        return finalise_alerts(with_recheck_time.drop("recheck_micros"), self.rule)

    def decisions(self) -> DataFrame:
        """Return each review's decision (one of ``DECISIONS``), observed drop and updated baseline.

        Intended for runs without idle checks.
        """
        return self._scan(_emit_decisions, _DECISION_SCHEMA)

    def progress(self) -> DataFrame:
        """Return a load's alerts and one final-state row per product, computed in a single scan.

        A final-state row has ``alert_seq`` 0 and the ``state`` and ``window`` to resume from. Both
        row types include ``window_seqs``.
        """
        return finalise_alerts(
            self._scan(_emit_alerts_and_final_state, _PROGRESS_SCHEMA), self.rule
        )

    def _entry_states(self, openings: DataFrame) -> DataFrame:
        """Compute each block's entry state. The first block of a new product does not need one."""
        threshold = explode(lit(self._thresholds)).alias("threshold")
        states = openings.select("product", "state")
        entries = states.select(
            "product", lit(0).cast("long").alias("block"), threshold, "state"
        )
        if not self._blocks.splits_products:
            return entries
        split_products = self._blocks.split_products
        initial_states = split_products.join(states, "product", "left").select(
            "product",
            threshold,
            "last_block",
            coalesce("state", initial_state()).alias("state"),
        )
        resolved = resolve_entry_states(
            self._blocks.packed, initial_states, self.rule
        ).select(*ENTRY_STATE_SCHEMA.names)
        return resolved.unionByName(
            entries.join(split_products, "product", "left_anti")
        )

    def _scan(
        self, emit: Callable[[Block, Scan], Iterable[Columns]], schema: StructType
    ) -> DataFrame:
        default_entries = [(threshold, State()) for threshold in self._thresholds]

        def scan_block(block: Block, entries: EntryStates) -> Iterator[Columns]:
            for threshold, state in entries or default_entries:
                yield from emit(block, Scan(block.stretch, state, threshold))

        return self._blocks.visit(scan_block, schema, self._entries)


def _build_raw_alerts(
    scan: Scan, seq: np.ndarray, reviewed_micros: np.ndarray
) -> Columns:
    """Build the ``RAW_ALERT_SCHEMA`` columns for a scan, excluding ``product``."""
    alert_rows = [alert.row for alert in scan.alerts]
    return {
        "alert_seq": scan.entry.alerts + 1 + np.arange(len(alert_rows)),
        "seq": seq[alert_rows],
        "reviewed_micros": reviewed_micros[alert_rows],
        "baseline": [alert.baseline for alert in scan.alerts],
        "current": scan.stretch.window_means[alert_rows],
        "idle": [alert.idle for alert in scan.alerts],
    }


def finalise_alerts(raw_alerts: DataFrame, rule: DropRule) -> DataFrame:
    """Round the metrics of raw alerts and assign each a severity and timestamp.

    Timestamps use the review's event time, not wall-clock time, so replays are deterministic.
    """
    baseline = col("baseline")
    current = col("current")
    idle = col("idle")
    drop_pct = round2((baseline - current) / baseline * 100.0)
    delay = when(idle, rule.idle_micros).otherwise(0)
    output_columns = {
        "previous_average": round2(baseline),
        "current_average": round2(current),
        "drop_percentage": drop_pct,
        "severity": severity(drop_pct, rule),
        "alerted_at": timestamp_micros(col("reviewed_micros") + delay),
        "raised_by": when(idle, "idle").otherwise("review"),
    }
    return raw_alerts.withColumns(output_columns).drop(
        "baseline", "current", "idle", "reviewed_micros"
    )


def _build_alerts_with_windows(block: Block, scan: Scan) -> Columns:
    seq = block.column("seq")
    alert_rows = np.array([alert.row for alert in scan.alerts])
    window_rows = alert_rows[:, None] + np.arange(1 - block.stretch.rule.window_size, 1)
    alerts = _build_raw_alerts(scan, seq, block.column("reviewed_micros"))
    return {
        **alerts,
        "window_seqs": _to_masked_list_array(seq[window_rows], window_rows >= 0),
    }


def _emit_alerts_with_context(block: Block, scan: Scan) -> Iterator[Columns]:
    if not scan.alerts:
        return
    segment = block.stretch
    window_size = block.stretch.rule.window_size
    last_row = len(block.reviews) - 1
    alert_rows = np.array([alert.row for alert in scan.alerts])
    baselines = np.array([alert.baseline for alert in scan.alerts])

    cooldown_rows = alert_rows[:, None] + np.arange(1, window_size + 1)
    recheck_rows = alert_rows + window_size + 1
    drops = drop_percentage(
        baselines[:, None], segment.window_means[np.minimum(cooldown_rows, last_row)]
    )
    recheck_micros = block.column("reviewed_micros")[np.minimum(recheck_rows, last_row)]
    yield {
        **_build_alerts_with_windows(block, scan),
        "threshold": np.full(len(alert_rows), scan.threshold),
        "review_no": scan.entry.reviews + 1 + alert_rows - segment.start,
        "cooldown_drops": _to_masked_list_array(drops, cooldown_rows <= last_row),
        "recheck_micros": pa.array(recheck_micros, mask=recheck_rows > last_row),
    }


def _emit_alerts_and_final_state(block: Block, scan: Scan) -> Iterator[Columns]:
    if scan.alerts:
        yield _build_alerts_with_windows(block, scan)
    if block.is_last:
        window = block.reviews[-block.stretch.rule.window_size :].to_pylist()
        if block.stretch.ends_in_silence:
            # An idle gap triggers at most one check, regardless of its duration.
            window[-1]["arrived_micros"] = END_OF_TIME
        yield {
            "alert_seq": [0],
            "window_seqs": [[review["seq"] for review in window]],
            "state": [scan.exit._asdict()],
            "window": [window],
        }


def _emit_decisions(block: Block, scan: Scan) -> Iterator[Columns]:
    segment, rule = block.stretch, block.stretch.rule
    scanned_rows = slice(segment.start, segment.stop)
    review_no = scan.entry.reviews + 1 + np.arange(segment.stop - segment.start)
    in_baseline = scan.absorbed[scanned_rows]
    alerted = np.zeros(len(review_no), dtype=bool)
    alerted[[alert.row - segment.start for alert in scan.alerts]] = True

    conditions = [
        review_no <= rule.baseline_size,
        review_no < rule.first_check,
        in_baseline,
        alerted,
    ]
    checked = (review_no >= rule.first_check) & (in_baseline | alerted)
    yield {
        "seq": block.column("seq")[scanned_rows],
        "decision": pa.array(DECISIONS).take(
            np.select(conditions, range(len(conditions)), len(conditions))
        ),
        "baseline_reviews": scan.entry.baseline_reviews + np.cumsum(in_baseline),
        "baseline": _nan_as_null(scan.baselines()[1:][scanned_rows]),
        "drop_percentage": _nan_as_null(
            np.where(checked, scan.drops()[scanned_rows], np.nan)
        ),
    }


def _nan_as_null(values: np.ndarray) -> pa.Array:
    return pa.array(values, from_pandas=True)


def _to_masked_list_array(matrix: np.ndarray, valid_mask: np.ndarray) -> pa.Array:
    """Convert each matrix row to a list of the values where ``valid_mask`` is true."""
    offsets = np.concatenate(([0], np.cumsum(valid_mask.sum(axis=1)))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, _nan_as_null(matrix[valid_mask]))
