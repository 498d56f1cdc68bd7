"""Replay a stored table as a stream, ordered by one of its columns.

The table is staged once, in parallel, in chunks that cover consecutive ranges of the order column.
The ``piece`` partition column holds the chunk index. A chunk is released by moving its folder into
the stream's source folder, so a micro-batch never reads a partial chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from plaudit import schemas
from plaudit.folders import Folder
from plaudit.functions.times import window_start
from plaudit.jobs.schedule import compute_range_bounds
from plaudit.settings import Batching
from plaudit.sources.store import Store
from plaudit.sources.topics import read_folder_stream

# By default a replay stops and resumes once.
DEFAULT_NUM_CHUNKS = 2

# Small row groups keep reads parallel: a chunk spans only some of the write tasks' files, and
# Spark can only split a file at row group boundaries.
ROW_GROUP_BYTES = 4 << 20

_PIECE = "piece"
_STAGED = "staged"
_RELEASED = "released"


class Feed:
    """A table staged for replay in a store. Staging it again in that store resumes the replay.

    ``label`` identifies the input, its chunks and the job settings. Job state is tied to a single
    ordered input, so the feed is rejected if the store has replayed another input under this name.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        label: str,
        rows: DataFrame,
        piece: Callable[[], Column],
    ) -> None:
        replay_folder = Folder(store.spark, f"{store.home}/replay/{name}")
        if replay_folder.names() not in ([], [label]):
            raise ValueError(
                f"{store.folder} has replayed other {name}; reset it or use a new one"
            )
        self._folder = Folder(store.spark, replay_folder.child(label))

        def create_staging_writer() -> DataFrameWriter:
            writer = rows.withColumn(_PIECE, piece()).write.partitionBy(_PIECE)
            writer = writer.option("parquet.block.size", ROW_GROUP_BYTES)
            return writer.format("parquet").option("compression", "zstd")

        attempt = Folder(store.spark, self._folder.child(_STAGED)).write_once(
            create_staging_writer
        )
        self._staged = f"{_STAGED}/{attempt}"
        released_folder = Folder(store.spark, self._folder.child(_RELEASED))
        released_folder.create()
        self.stream = read_folder_stream(
            store.spark, released_folder.path, rows.schema, None
        )

    @classmethod
    def in_order(
        cls,
        store: Store,
        name: str,
        label: str,
        rows: DataFrame,
        order: str,
        pieces: int,
    ) -> Feed:
        """Create a feed range-partitioned by ``order`` into ``pieces`` chunks of similar size."""
        return cls(
            store,
            name,
            label,
            rows,
            lambda: find_chunk_index(order, compute_range_bounds(rows, order, pieces)),
        )

    def waiting(self) -> DataFrame:
        """Return the unreleased rows, with their chunk index in the ``piece`` column."""
        schema = schemas.concat_schemas(
            self.stream.schema, schemas.build_schema(**{_PIECE: schemas.INT})
        )
        reader = self.stream.sparkSession.read.schema(schema)
        return reader.parquet(self._folder.child(self._staged))

    def release(self, piece: int) -> None:
        """Move a chunk into the stream's source folder, unless it is empty or already released."""
        staged_path = f"{self._staged}/{_PIECE}={piece}"
        if self._folder.holds(staged_path):
            self._folder.rename(staged_path, f"{_RELEASED}/{piece:06d}")


def find_chunk_index(
    order: str, upper_bounds: Sequence[int], start_index: int = 0
) -> Column:
    """Build a binary search expression for the first chunk with an upper bound >= ``order``."""
    if len(upper_bounds) <= 1:
        return lit(start_index)
    mid = len(upper_bounds) // 2
    left = find_chunk_index(order, upper_bounds[:mid], start_index)
    right = find_chunk_index(order, upper_bounds[mid:], start_index + mid)
    return when(col(order) <= upper_bounds[mid - 1], left).otherwise(right)


def create_consumer_feeds(
    store: Store,
    label: str,
    messages: DataFrame,
    replies: DataFrame,
    pieces: int,
    batching: Batching,
) -> tuple[Feed, Feed]:
    """Create replay feeds for messages and recorded replies.

    As with a live model, a reply never arrives before any message in its window. The ordering is
    derived from offsets and windows, so it holds even when arrival times are out of order.
    """
    message_feed = Feed.in_order(
        store, "review_messages", label, messages, "msg_offset", pieces
    )

    def compute_reply_chunk_index() -> Column:
        window = window_start("received_at", batching.window_seconds).alias(
            "window_start"
        )
        last_chunks_df = (
            message_feed.waiting().groupBy(window).agg(F.max(_PIECE).alias(_PIECE))
        )
        first_calls_df = (
            replies.join(last_chunks_df, "window_start")
            .groupBy(_PIECE)
            .agg(F.min("call_id"))
        )
        lower_bounds = [
            when(col("call_id") >= call_id, chunk)
            for chunk, call_id in first_calls_df.collect()
        ]
        return array_max(array(lit(0), *lower_bounds))

    return message_feed, Feed(
        store, "scoring_replies", label, replies, compute_reply_chunk_index
    )


def replay_feeds(
    feeds: Sequence[Feed], pieces: int, start_query: Callable[[], StreamingQuery]
) -> None:
    """Release the feeds one chunk at a time, restarting the query from its checkpoint for each."""
    for chunk in range(pieces):
        for feed in feeds:
            feed.release(chunk)
        start_query().awaitTermination()
