"""Partition the scored log into blocks so that no task holds more than one block of a product.

Each scan task first packs its reviews into per-product arrays, called *runs*, so the shuffle moves
a few large rows instead of many small ones. Only *skewed* products, whose reviews exceed one block,
are range-partitioned evenly across the cluster, sorted and assigned to numbered blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cached_property
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    struct,
    unix_micros,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from plaudit import schemas
from plaudit.drops.scan import State, ReviewSegment
from plaudit.drops.settle import PACKED_BLOCK, STATE, serialize_segment
from plaudit.functions.numbers import cents, floor_div, points
from plaudit.plans.ordered import in_order, running_sum
from plaudit.plans.shapes import BROADCAST_ROWS, broadcast_if_small, is_small_source
from plaudit.plans.shared_storage import checkpointed, materialised
from plaudit.schemas import DOUBLE, LONG, STRING
from plaudit.settings import DropRule

BLOCK_ROWS_CONF = "spark.plaudit.detectorBlockRows"
DEFAULT_BLOCK_ROWS = 500_000

# The review fields used by the detector.
REVIEW_SCHEMA = schemas.build_schema(
    seq=LONG, reviewed_micros=LONG, arrived_micros=LONG, points=LONG, cents=LONG
).toNullable()
ENTRY_STATE_SCHEMA = schemas.build_schema(
    product=STRING, block=LONG, threshold=DOUBLE, state=STATE
)

_RUN_SCHEMA = schemas.build_schema(product=STRING, reviews=ArrayType(REVIEW_SCHEMA))
_PARTS = _BEFORE, _OWN, _AFTER = range(3)


class Block(NamedTuple):
    """A block loaded in a task. ``reviews`` includes one window of context on each side."""

    number: int
    reviews: pa.StructArray
    stretch: ReviewSegment

    def column(self, name: str) -> np.ndarray:
        return self.reviews.field(name).to_numpy()

    @property
    def is_last(self) -> bool:
        return self.stretch.stop == len(self.reviews)

    @property
    def is_whole_product(self) -> bool:
        return self.number == 0 and self.is_last


EntryStates = list[tuple[float, State]]
BlockVisitor = Callable[[Block, EntryStates], Iterable[Mapping[str, Any]]]


class BlockedLog:
    """A log partitioned into blocks of consecutive reviews per product.

    ``prior_windows`` holds each product's latest reviews preceding this log, in the array column
    ``window``. If ``now_micros`` is set, sufficiently long intervals between ``scored_at`` values,
    or between the last review and now, count as idle gaps.
    """

    def __init__(
        self,
        log: DataFrame,
        rule: DropRule,
        prior_windows: DataFrame | None = None,
        now_micros: int | None = None,
    ) -> None:
        self.rule, self._now_micros = rule, now_micros
        block_rows = max(get_block_rows(log.sparkSession), rule.window_size + 1)

        runs = _pack_runs(
            _select_review_columns(log).sortWithinPartitions(xxhash64("product"))
        )
        self._busy: DataFrame | None = None
        if not is_small_source(log, block_rows):
            runs = checkpointed(runs)
            self._busy = _find_multi_block_products(runs, block_rows)

        if self.splits_products:
            skewed_runs = _build_sorted_runs(
                runs.join(self._busy, "product", "left_semi")
            )
            single_block_parts = _assign_to_first_block(
                runs.join(self._busy, "product", "left_anti"), _OWN
            )
            skewed_parts = _assign_runs_to_blocks(
                skewed_runs, block_rows, rule.window_size
            )
            self._parts = skewed_parts.unionByName(single_block_parts)
        else:
            self._parts = _assign_to_first_block(runs, _OWN)
        if prior_windows is not None:
            prior_runs = prior_windows.select("product", col("window").alias("reviews"))
            self._parts = self._parts.unionByName(
                _assign_to_first_block(prior_runs, _BEFORE)
            )

    @property
    def splits_products(self) -> bool:
        return self._busy is not None

    def visit(
        self,
        visitor: BlockVisitor,
        schema: StructType,
        entries: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``visitor`` to each block and its ``ENTRY_STATE_SCHEMA`` rows, if any.

        The visitor yields tables as dictionaries of columns. ``product`` is added automatically,
        and any other missing columns are filled with nulls.
        """
        return self._visit(self._parts, visitor, schema, entries)

    @cached_property
    def packed(self) -> DataFrame:
        """The blocks of multi-block products, serialized for ``resolve_entry_states``."""
        skewed_parts = self._parts.join(self._busy, "product", "left_semi")
        packed = self._visit(skewed_parts, _serialize_block, PACKED_BLOCK, entries=None)
        return materialised(packed, partition_by="block")

    @cached_property
    def split_products(self) -> DataFrame:
        """The multi-block products, with their ``last_block`` and number of ``reviews``."""
        aggregates = F.max("block").alias("last_block"), F.sum("reviews").alias(
            "reviews"
        )
        return checkpointed(self.packed.groupBy("product").agg(*aggregates))

    def _visit(
        self,
        all_parts: DataFrame,
        visitor: BlockVisitor,
        schema: StructType,
        entries: DataFrame | None,
    ) -> DataFrame:
        rule = self.rule
        now_micros = self._now_micros
        arrow_schema = to_arrow_schema(schema)
        empty_table = arrow_schema.empty_table()

        def visit_block(
            key: tuple, parts: pa.Table, block_entries: pa.Table
        ) -> pa.Table:
            product, block_number = key
            block = _assemble_block(block_number.as_py(), parts, rule, now_micros)
            if block.number > 0 and block.stretch.start == block.stretch.stop:
                return empty_table
            states = [
                (row["threshold"], State(**row["state"]))
                for row in block_entries.to_pylist()
            ]
            batches = [
                _batch(product, columns, arrow_schema)
                for columns in visitor(block, states)
            ]
            return pa.Table.from_batches(batches) if batches else empty_table

        if entries is None:
            entries = schemas.empty(all_parts.sparkSession, ENTRY_STATE_SCHEMA)
        blocks = all_parts.groupBy("product", "block")
        return blocks.cogroup(entries.groupBy("product", "block")).applyInArrow(
            visit_block, schema
        )


def get_block_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(BLOCK_ROWS_CONF, str(DEFAULT_BLOCK_ROWS)))


def _select_review_columns(log: DataFrame) -> DataFrame:
    """Project the log to ``product`` and the ``REVIEW_SCHEMA`` columns."""
    return log.select(
        "product",
        "seq",
        unix_micros("reviewed_at").alias("reviewed_micros"),
        unix_micros("scored_at").alias("arrived_micros"),
        points().alias("points"),
        cents().alias("cents"),
    )


def _pack_runs(reviews_df: DataFrame) -> DataFrame:
    """Pack adjacent reviews of a product into one row, spanning at most one Arrow batch."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            products = pc.run_end_encode(batch["product"])
            offsets = np.insert(products.run_ends.to_numpy(), 0, 0)
            reviews = batch.drop_columns("product").to_struct_array()
            runs = pa.ListArray.from_arrays(offsets, reviews)
            yield pa.record_batch({"product": products.values, "reviews": runs})

    return reviews_df.mapInArrow(pack_batches, _RUN_SCHEMA)


def _assign_to_first_block(runs: DataFrame, part: int) -> DataFrame:
    return runs.withColumns({"block": lit(0).cast("long"), "part": lit(part)})


def _find_multi_block_products(runs: DataFrame, block_rows: int) -> DataFrame | None:
    """Return the products with more than ``block_rows`` reviews, or None if there are none."""
    review_counts = runs.groupBy("product").agg(F.sum(size("reviews")).alias("reviews"))
    skewed_products = checkpointed(
        review_counts.where(col("reviews") > block_rows).select("product")
    )
    if not (count := skewed_products.count()):
        return None
    return broadcast(skewed_products) if count <= BROADCAST_ROWS else skewed_products


def _build_sorted_runs(runs: DataFrame) -> DataFrame:
    """Repack runs in ``seq`` order, adding the product's cumulative review count as ``end``.

    Range partitioning spreads a skewed product over as many tasks as it needs.
    """
    reviews_df = runs.select("product", inline("reviews")).repartitionByRange(
        "product", "seq"
    )
    runs = checkpointed(_pack_runs(reviews_df.sortWithinPartitions("product", "seq")))
    runs = runs.withColumn("first_seq", col("reviews")[0]["seq"])
    run_sizes = runs.select("product", "first_seq", size("reviews").alias("end"))
    end_offsets = in_order(
        run_sizes, ["product"], ["first_seq"], end=running_sum(col("end"))
    )
    return runs.join(broadcast_if_small(end_offsets), ["product", "first_seq"])


def _assign_runs_to_blocks(
    runs: DataFrame, block_rows: int, window_size: int
) -> DataFrame:
    """Slice runs into each nearby block's preceding context, own rows and following context."""
    run_start = col("end") - size("reviews")
    run_end = col("end")
    candidate_blocks = sequence(
        greatest(floor_div(run_start, block_rows) - 1, lit(0)),
        floor_div(run_end, block_rows) + 1,
    )
    boundaries = [
        col("block") * block_rows + offset
        for offset in (1 - window_size, 0, block_rows, block_rows + window_size + 1)
    ]
    overlaps = [
        struct(
            lit(part).alias("part"),
            (greatest(start, run_start) - run_start).cast("int").alias("skipped"),
            (least(end, run_end) - greatest(start, run_start))
            .cast("int")
            .alias("taken"),
        )
        for part, (start, end) in zip(_PARTS, pairwise(boundaries))
    ]
    review_slice = F.slice("reviews", col("skipped") + 1, col("taken"))
    return (
        runs.withColumn("block", explode(candidate_blocks))
        .select("product", "reviews", "block", inline(array(*overlaps)))
        .where(col("taken") > 0)
        .select("product", review_slice.alias("reviews"), "block", "part")
    )


def _assemble_block(
    block_number: int, parts: pa.Table, rule: DropRule, now_micros: int | None
) -> Block:
    runs = parts["reviews"].combine_chunks()
    part_ids = np.repeat(parts["part"].to_numpy(), runs.value_lengths().to_numpy())
    reviews = runs.flatten()
    reviews = reviews.take(np.lexsort((reviews.field("seq").to_numpy(), part_ids)))
    start = int((part_ids < _OWN).sum())
    stop = int((part_ids < _AFTER).sum())

    idle_mask = np.zeros(len(reviews), dtype=bool)
    if now_micros is not None:
        gaps = np.diff(reviews.field("arrived_micros").to_numpy(), append=now_micros)
        # Except for block 0, an idle gap just before a block is checked by the previous block.
        first_row = start if block_number else 0
        idle_mask[first_row:] = gaps[first_row:] >= rule.idle_micros
    row_points, row_cents = (
        reviews.field(name).to_numpy() for name in ("points", "cents")
    )
    return Block(
        block_number,
        reviews,
        ReviewSegment(rule, row_points, row_cents, idle_mask, start, stop),
    )


def _batch(
    product: pa.Scalar, columns: Mapping[str, Any], schema: pa.Schema
) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    provided = {"product": pa.repeat(product, num_rows), **columns}
    arrays = [
        (
            provided[field.name]
            if field.name in provided
            else pa.nulls(num_rows, field.type)
        )
        for field in schema
    ]
    return pa.record_batch(arrays, schema=schema)


def _serialize_block(block: Block, _: EntryStates) -> Iterator[dict[str, list]]:
    segment = block.stretch
    review_count = segment.stop - segment.start
    yield {
        "block": [block.number],
        "reviews": [review_count],
        "numbers": [serialize_segment(segment)],
    }
