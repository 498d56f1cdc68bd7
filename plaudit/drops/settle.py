"""Resolve the detector's exact entry state for every block of a high-volume product, in parallel.

A block's entry state depends on all preceding blocks, but only weakly: a slightly different
baseline changes few decisions. Blocks are therefore scanned speculatively from estimated states,
and their state deltas are propagated to refine the estimates. A block is *settled* once all
preceding blocks are settled and its estimate matches the propagated state, so the result is
identical to a sequential scan. Each iteration settles at least one block per product, and usually
far more.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType

from plaudit import schemas
from plaudit.drops.scan import Scan, State, ReviewSegment
from plaudit.plans.shapes import BROADCAST_ROWS
from plaudit.plans.shared_storage import checkpointed
from plaudit.schemas import BOOLEAN, DOUBLE, LONG, STRING
from plaudit.settings import DropRule

# The speculative lookahead is this multiple of the number of settled blocks, capped at
# MAX_OPEN_BLOCKS to bound the number of states that one task has to propagate.
REACH_FACTOR = 8
MAX_OPEN_BLOCKS = 50_000

STATE = schemas.build_schema(**dict.fromkeys(State._fields, LONG))
PACKED_BLOCK = schemas.build_schema(
    product=STRING, block=LONG, reviews=LONG, numbers=BinaryType()
)
_GUESS = schemas.build_schema(
    product=STRING, threshold=DOUBLE, last_block=LONG, block=LONG, state=STATE
)
_SCANNED = schemas.concat_schemas(
    _GUESS, schemas.build_schema(exit=STATE, exit_cooldowns=ArrayType(LONG))
)
_REVISED = schemas.concat_schemas(_GUESS, schemas.build_schema(settled=BOOLEAN))


class BlockOutcome(NamedTuple):
    """Result of a speculative block scan, with the estimated exit cooldown per entry cooldown."""

    entry: State
    exit: State
    exit_cooldowns: Sequence[int]

    def holds_for(self, entry_state: State) -> bool:
        """Return whether a scan from ``entry_state`` makes the same decisions, ignoring counters."""
        counters = {"baseline_reviews": 0, "alerts": 0}
        return entry_state._replace(**counters) == self.entry._replace(**counters)

    def exit_from(self, entry_state: State) -> State:
        exit_state = State(
            *(
                value + new - old
                for value, old, new in zip(entry_state, self.entry, self.exit)
            )
        )
        return exit_state._replace(cooldown=self.exit_cooldowns[entry_state.cooldown])


def serialize_segment(segment: ReviewSegment) -> bytes:
    """Serialize a segment to one binary value, so each iteration can reread it without a shuffle."""
    idle_flags = np.zeros(segment.stop, dtype=np.int64)
    idle_flags[segment.silences] = 1
    points = segment.points[: segment.stop]
    cents = segment.cents[: segment.stop]
    return np.stack((points, cents, idle_flags)).tobytes()


def resolve_entry_states(
    packed_blocks: DataFrame, trials: DataFrame, rule: DropRule
) -> DataFrame:
    """Return each trial's entry ``state`` for every ``block`` from 0 to its ``last_block``.

    A trial is a row of ``product, threshold, last_block`` and the ``state`` before block 0.
    ``packed_blocks`` is stored by block number, so each iteration reads only the unsettled range.
    """
    estimates = checkpointed(
        trials.withColumn("block", lit(0).cast("long")).select(*_GUESS.names)
    )
    settled_dfs = [estimates.limit(0)]
    while True:
        row_count, min_block, max_block = estimates.agg(
            count("*"), F.min("block"), F.max("block")
        ).first()
        if not row_count:
            return checkpointed(reduce(DataFrame.unionByName, settled_dfs))
        build_side = broadcast(estimates) if row_count <= BROADCAST_ROWS else estimates
        pending_blocks = packed_blocks.where(col("block").between(min_block, max_block))
        scanned = pending_blocks.join(build_side, ["product", "block"]).mapInArrow(
            lambda batches: _scan_blocks(batches, rule), _SCANNED
        )
        by_trial = scanned.groupBy("product", "threshold")
        updated = checkpointed(by_trial.applyInArrow(_update_entry_states, _REVISED))
        settled_dfs.append(updated.where("settled").drop("settled"))
        estimates = updated.where(~col("settled")).drop("settled")


def outcome_of(scan: Scan) -> BlockOutcome:
    """Summarise a scan, estimating the exit cooldown for every other entry cooldown.

    During a sustained drop every check raises an alert, so an incorrect cooldown would otherwise
    propagate from block to block and be corrected at only one block per iteration.
    """
    segment = scan.stretch
    num_rows = segment.stop - segment.start
    alert_interval = segment.rule.window_size + 1
    cooldowns = np.full(alert_interval, scan.exit.cooldown)
    if not len(segment.silences):
        next_check = np.arange(num_rows + alert_interval)
        meets_threshold = scan.drops()[segment.start : segment.stop] >= scan.threshold
        next_check[:num_rows] += np.where(meets_threshold, alert_interval, 1)
        while next_check[:alert_interval].min() < num_rows:
            next_check = next_check[next_check]
        cooldowns = next_check[:alert_interval] - num_rows
        cooldowns[scan.entry.cooldown] = scan.exit.cooldown
    return BlockOutcome(scan.entry, scan.exit, cooldowns.tolist())


def propagate_states(
    outcomes: Sequence[BlockOutcome], first: int, last: int
) -> tuple[list[State], int]:
    """Return the updated entry states starting at block ``first``, and how many are settled.

    ``outcomes`` covers consecutive blocks, the first of which was scanned from its exact entry
    state. States for later blocks are extrapolated from the last outcome.
    """
    entry_states, num_settled = [outcomes[0].entry], 0
    for i, outcome in enumerate(outcomes):
        if num_settled == i and outcome.holds_for(entry_states[i]):
            num_settled += 1
        entry_states.append(outcome.exit_from(entry_states[i]))
    frontier = first + num_settled
    if frontier == last:
        return entry_states, len(entry_states)
    target_count = (
        min(last, frontier + min(REACH_FACTOR * frontier, MAX_OPEN_BLOCKS)) - first
    )
    while len(entry_states) < target_count:
        entry_states.append(outcomes[-1].exit_from(entry_states[-1]))
    return entry_states[:target_count], num_settled


def _scan_blocks(
    batches: Iterator[pa.RecordBatch], rule: DropRule
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            points, cents, idle_flags = np.frombuffer(
                row["numbers"], dtype=np.int64
            ).reshape(3, -1)
            stop = len(points)
            segment = ReviewSegment(
                rule, points, cents, idle_flags, stop - row["reviews"], stop
            )
            outcome = outcome_of(Scan(segment, State(**row["state"]), row["threshold"]))
            row.update(
                exit=outcome.exit._asdict(), exit_cooldowns=outcome.exit_cooldowns
            )
        yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(_SCANNED))


def _update_entry_states(scanned: pa.Table) -> pa.Table:
    rows = scanned.sort_by("block").to_pylist()
    outcomes = [
        BlockOutcome(State(**r["state"]), State(**r["exit"]), r["exit_cooldowns"])
        for r in rows
    ]
    first_row = rows[0]
    entry_states, num_settled = propagate_states(
        outcomes, first_row["block"], first_row["last_block"]
    )
    updated_rows = [
        {
            **first_row,
            "block": first_row["block"] + i,
            "state": state._asdict(),
            "settled": i < num_settled,
        }
        for i, state in enumerate(entry_states)
    ]
    return pa.Table.from_pylist(updated_rows, to_arrow_schema(_REVISED))
