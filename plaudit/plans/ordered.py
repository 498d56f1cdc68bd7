"""Skew-resistant running and moving aggregates per key.

``Window.partitionBy(key)`` sorts all rows of a key in a single task. To avoid this, hot keys are
range-partitioned into slices of consecutive rows. Each slice is windowed separately and needs only
minimal state from the preceding slices: their totals for a running aggregate, or their last few
rows for a moving one. Slice boundaries are sampled and affect only load balance, never the result.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    get,
    greatest,
    lit,
    row_number,
    split,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from plaudit import schemas
from plaudit.plans.shapes import is_small_source, slice_rows
from plaudit.plans.shared_storage import materialised

# Slices are hash-partitioned across tasks, so several small slices per task balance better.
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 16

_KEY = "_key"
_SLICE = "_slice"
_BORROWED = "_borrowed"
_LOWEST_LONG = -(2**63)

Position = tuple[int, ...]


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over a key's rows, up to and including the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class MovingAggregate:
    """An aggregate expression over the current row and the ``size - 1`` preceding rows."""

    aggregate: Column
    size: int


def running_sum(value: Column) -> RunningAggregate:
    """Define a running sum of ``value``, which must not be null."""
    return RunningAggregate(value, F.sum, operator.add)


def running_count() -> RunningAggregate:
    return running_sum(lit(1))


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum of ``value``, ignoring nulls."""
    return RunningAggregate(value, F.max, greatest)


def in_order(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate | MovingAggregate,
) -> DataFrame:
    """Add running and moving aggregates per key.

    The ``order`` columns must be integers or timestamps, with no ties within a key. Nulls sort
    first. Large inputs are materialised up front so that the source, which is usually much larger
    because of its text columns, is scanned only once.
    """
    if is_small_source(rows):
        return _with_window_aggregates(rows, keys, order, columns)
    rows = materialised(rows)
    hashed_df = rows.withColumn(_KEY, xxhash64(lit(0), *keys))
    sort_key = [col(_KEY), *(_as_long(rows, name) for name in order)]
    boundaries = _sample_slice_boundaries(hashed_df, sort_key)
    if not boundaries:
        return _with_window_aggregates(rows, keys, order, columns)

    is_hot_key = col(_KEY).isin(sorted({boundary[0] for boundary in boundaries}))
    sliced_df = hashed_df.withColumn(
        _SLICE, when(is_hot_key, _find_slice_index(sort_key, boundaries)).otherwise(0)
    )
    hot_key_df = sliced_df.filter(is_hot_key).drop(_KEY)
    running_specs = {
        name: spec
        for name, spec in columns.items()
        if isinstance(spec, RunningAggregate)
    }
    lookback = max(
        (
            spec.size - 1
            for spec in columns.values()
            if isinstance(spec, MovingAggregate)
        ),
        default=0,
    )

    padded_df = sliced_df.drop(_KEY).withColumn(_BORROWED, lit(False))
    if lookback:
        padded_df = padded_df.unionByName(
            _build_overlap_rows(hot_key_df, keys, order, lookback)
        )
    is_original = ~col(_BORROWED)
    masked_specs = {
        name: RunningAggregate(
            when(is_original, spec.value), spec.aggregate, spec.merge
        )
        for name, spec in running_specs.items()
    }
    result_df = _with_window_aggregates(
        padded_df, [_SLICE, *keys], order, columns | masked_specs
    ).filter(is_original)
    if running_specs:
        result_df = _merge_prior_slice_aggregates(
            result_df, hot_key_df, keys, running_specs
        )
    return result_df.drop(_SLICE, _BORROWED)


def _with_window_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: dict[str, RunningAggregate | MovingAggregate],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def build_window_expr(spec: RunningAggregate | MovingAggregate) -> Column:
        if isinstance(spec, RunningAggregate):
            return spec.aggregate(spec.value).over(running_window)
        return spec.aggregate.over(window.rowsBetween(1 - spec.size, Window.currentRow))

    return rows.withColumns(
        {name: build_window_expr(spec) for name, spec in columns.items()}
    )


def _as_long(rows: DataFrame, name: str) -> Column:
    is_timestamp = rows.schema[name].dataType == schemas.TIMESTAMP
    return coalesce(unix_micros(name) if is_timestamp else col(name), lit(_LOWEST_LONG))


def _sample_slice_boundaries(
    rows: DataFrame, sort_key: Sequence[Column]
) -> list[Position]:
    """Return the sorted slice boundaries for hot keys, or an empty list if there are no hot keys.

    The slice count, and therefore the sample size, is bounded by the number of shuffle partitions.
    """
    spark, row_count = rows.sparkSession, rows.count()
    rows_per_task = max(
        slice_rows(spark),
        row_count / int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    if row_count <= rows_per_task:
        return []
    fraction = min(1.0, SLICES_PER_TASK * SAMPLES_PER_SLICE / rows_per_task)
    sample = sorted(
        map(tuple, rows.select(*sort_key).sample(fraction, seed=0).collect())
    )
    step = max(1, round(fraction * rows_per_task / SLICES_PER_TASK))

    samples_by_key = (
        list(points) for _, points in groupby(sample, operator.itemgetter(0))
    )
    hot_key_samples = (
        points for points in samples_by_key if len(points) > fraction * rows_per_task
    )
    return [boundary for points in hot_key_samples for boundary in points[step::step]]


def _find_slice_index(sort_key: Sequence[Column], boundaries: list[Position]) -> Column:
    """Count the boundaries at or before ``sort_key`` using binary search.

    The search uses ``F.aggregate`` because Spark would expand chained projections exponentially.
    """
    boundary_arrays = [_long_array(values) for values in zip(*boundaries)]

    def advance_index(index: Column, step: Column) -> Column:
        boundary = [get(values, index + step - 1) for values in boundary_arrays]
        return when(_is_at_or_after(sort_key, boundary), index + step).otherwise(index)

    steps = [2**level for level in reversed(range(len(boundaries).bit_length()))]
    return F.aggregate(lit(steps), lit(0), advance_index)


def _long_array(values: Sequence[int]) -> Column:
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _is_at_or_after(sort_key: Sequence[Column], boundary: Sequence[Column]) -> Column:
    """Return ``sort_key >= boundary``, compared lexicographically."""
    if len(sort_key) == 1:
        return sort_key[0] >= boundary[0]
    tiebreaker = _is_at_or_after(sort_key[1:], boundary[1:])
    return when(sort_key[0] == boundary[0], tiebreaker).otherwise(
        sort_key[0] > boundary[0]
    )


def _build_overlap_rows(
    hot_key_df: DataFrame, keys: Sequence[str], order: Sequence[str], lookback: int
) -> DataFrame:
    """Return copies of the ``lookback`` rows preceding each slice, assigned to that slice."""
    descending_window = Window.partitionBy(_SLICE, *keys).orderBy(*map(desc, order))
    tail_df = hot_key_df.withColumn("_from_end", row_number().over(descending_window))
    tail_df = tail_df.filter(col("_from_end") <= lookback)
    following_window = (
        Window.partitionBy(*keys).orderBy(*order).rowsBetween(1, lookback)
    )
    targets_df = tail_df.withColumn(
        "_reached", collect_set(_SLICE).over(following_window)
    )
    overlap_df = targets_df.withColumn(
        _SLICE, explode(array_remove("_reached", col(_SLICE)))
    )
    return overlap_df.select(*hot_key_df.columns, lit(True).alias(_BORROWED))


def _merge_prior_slice_aggregates(
    result_df: DataFrame,
    hot_key_df: DataFrame,
    keys: Sequence[str],
    running_specs: dict[str, RunningAggregate],
) -> DataFrame:
    """Merge each slice's running aggregates with the totals of the same key's preceding slices.

    The broadcast side has one row per hot-key slice, at most two per boundary, for any input size.
    """
    slice_totals_df = hot_key_df.groupBy(*keys, _SLICE).agg(
        *(
            spec.aggregate(spec.value).alias(name)
            for name, spec in running_specs.items()
        )
    )
    prior_window = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_aggs = [
        spec.aggregate(col(name)).over(prior_window).alias(name)
        for name, spec in running_specs.items()
    ]
    prior_df = slice_totals_df.select(
        struct(*keys, _SLICE).alias("_of"), struct(*prior_aggs).alias("_before")
    )

    join_conditions = [
        col(name).eqNullSafe(col("_of")[name]) for name in (*keys, _SLICE)
    ]
    merged_columns = {
        name: coalesce(spec.merge(col("_before")[name], col(name)), col(name))
        for name, spec in running_specs.items()
    }
    joined_df = result_df.join(broadcast(prior_df), join_conditions, "left")
    return joined_df.withColumns(merged_columns).drop("_of", "_before")
