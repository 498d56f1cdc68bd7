"""Tune the alert threshold by replaying the detector on the stored log."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from plaudit import schemas
from plaudit.drops.blocks import Block, BlockedLog, EntryStates
from plaudit.drops.detector import SEVERITIES, Detection, initial_state
from plaudit.drops.scan import Scan, State
from plaudit.drops.settle import resolve_entry_states
from plaudit.plans.shared_storage import checkpointed
from plaudit.schemas import DOUBLE, LONG, STRING
from plaudit.settings import DropRule

LOWEST_THRESHOLD, HIGHEST_THRESHOLD = 0.0, 100.0
STEPS_PER_RUN = 3

_CALIBRATION_SCHEMA = schemas.build_schema(
    product=STRING, reviews=LONG, budget=LONG, threshold=DOUBLE, alerts=LONG
)


def sweep_thresholds(
    log: DataFrame,
    thresholds: Sequence[float] = (10, 20, 30, 40, 50),
    rule: DropRule = DropRule(),
) -> DataFrame:
    """Count alerts by severity for every product and threshold, shuffling the log only once."""
    severity_counts = {
        name.lower(): count_if(col("severity") == name) for name in SEVERITIES
    }
    count_exprs = {"alerts": count("*"), **severity_counts}
    alert_counts = (
        Detection(log, rule, thresholds).alerts().groupBy("threshold", "product")
    )
    alert_counts = alert_counts.agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.min("seq").alias("first_seq"),
    )
    trials = (
        log.select("product")
        .distinct()
        .withColumn("threshold", explode(lit([*thresholds])))
    )
    return trials.join(alert_counts, ["threshold", "product"], "left").fillna(
        0, list(count_exprs)
    )


def calibrate_thresholds(
    log: DataFrame,
    reviews_per_alert: int = 200,
    steps: int = 8,
    rule: DropRule = DropRule(),
) -> DataFrame:
    """Binary search for a threshold that keeps each monitored product within its alert budget.

    Returns the lowest tested threshold within budget, or the maximum threshold if there is none.
    A product that fits in one block is searched within its task. A larger one needs a parallel
    detector run per ``STEPS_PER_RUN`` steps, evaluating all candidate thresholds for those steps.
    """
    blocks = BlockedLog(log, rule)
    calibrated = blocks.visit(
        partial(_bisect_block, reviews_per_alert, steps), _CALIBRATION_SCHEMA
    )
    if blocks.splits_products:
        return calibrated.unionByName(
            _bisect_split_products(blocks, reviews_per_alert, steps)
        )
    return calibrated


def _bisect_block(
    reviews_per_alert: int, steps: int, block: Block, _: EntryStates
) -> Iterator[dict[str, list]]:
    num_reviews = len(block.reviews)
    if not block.is_whole_product or num_reviews < block.stretch.rule.first_check:
        return
    budget = math.ceil(num_reviews / reviews_per_alert)
    low, high = LOWEST_THRESHOLD, HIGHEST_THRESHOLD
    for _step in range(steps):
        mid = (low + high) / 2
        within_budget = len(Scan(block.stretch, State(), mid).alerts) <= budget
        low, high = (low, mid) if within_budget else (mid, high)
    num_alerts = len(Scan(block.stretch, State(), high).alerts)
    yield {
        "reviews": [num_reviews],
        "budget": [budget],
        "threshold": [high],
        "alerts": [num_alerts],
    }


def _bisect_split_products(
    blocks: BlockedLog, reviews_per_alert: int, steps: int
) -> DataFrame:
    """Calibrate multi-block products; each run bisects over equal-width cells starting at ``low``."""
    budget = ceil(col("reviews") / reviews_per_alert)
    search_state = blocks.split_products.withColumns(
        {"budget": budget, "low": lit(LOWEST_THRESHOLD)}
    )
    columns = search_state.columns
    width = HIGHEST_THRESHOLD - LOWEST_THRESHOLD
    for completed_steps in range(0, max(steps, 1), STEPS_PER_RUN):
        num_cells = 2 ** min(STEPS_PER_RUN, steps - completed_steps)
        width /= num_cells
        evaluated = _with_alert_counts(
            blocks, search_state.select(columns), num_cells, width
        )
        selected = evaluated.withColumn("cell", _bisect_cells(0, num_cells))
        low = col("low") + col("cell") * width
        updates = {
            "low": low,
            "threshold": low + width,
            "alerts": get("counts", "cell"),
        }
        search_state = checkpointed(selected.withColumns(updates))
    return search_state.select(*_CALIBRATION_SCHEMA.names)


def _bisect_cells(start: int, end: int) -> Column:
    """Return the cell index found by bisecting the alert ``counts`` at the cells' upper bounds."""
    if end - start == 1:
        return lit(start)
    mid = (start + end) // 2
    lower = _bisect_cells(start, mid)
    upper = _bisect_cells(mid, end)
    return when(col("counts")[mid - 1] <= col("budget"), lower).otherwise(upper)


def _with_alert_counts(
    blocks: BlockedLog, search_state: DataFrame, num_cells: int, width: float
) -> DataFrame:
    """Add alert ``counts`` per threshold, read from the entry state one past the last block."""
    upper_bounds = array(
        *(col("low") + width * (cell + 1) for cell in range(num_cells))
    )
    trials = search_state.select(
        "product",
        explode(upper_bounds).alias("threshold"),
        (col("last_block") + 1).alias("last_block"),
        initial_state().alias("state"),
    )
    final_states = resolve_entry_states(blocks.packed, trials, blocks.rule).filter(
        col("block") == col("last_block")
    )
    counts = sort_array(collect_list(struct("threshold", "state.alerts")))["alerts"]
    return search_state.join(
        final_states.groupBy("product").agg(counts.alias("counts")), "product"
    )
