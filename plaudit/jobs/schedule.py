"""Scheduling of incremental loads from an append-only log."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx

from plaudit.sources.tables import BATCH_LABEL, ParquetTable

_LABEL_PREFIX = "through-seq-"
_QUANTILE_ACCURACY = 1_000


def compute_range_bounds(df: DataFrame, order: str, num_ranges: int) -> list[int]:
    """Return inclusive upper bounds of similarly sized ``order`` ranges, or [] for empty input."""
    fractions = [(i + 1) / num_ranges for i in range(num_ranges)]
    accuracy = max(_QUANTILE_ACCURACY, 10 * num_ranges)
    bounds, max_value = df.agg(
        percentile_approx(order, fractions, accuracy), F.max(order)
    ).first()
    return (
        []
        if max_value is None
        else [*(min(bound, max_value) for bound in bounds[:-1]), max_value]
    )


def iter_pending_loads(
    log: DataFrame, last_seq: int, first_output: ParquetTable, last_output: ParquetTable
) -> Iterator[tuple[DataFrame, str]]:
    """Yield the rows and label of each load needed to bring a job up to ``last_seq``.

    Progress is read from the labels of the first and last tables that the job writes. A load that
    failed between the two writes is retried with the same rows before any new load.
    """
    watermark = max(_get_written_end_seqs(last_output), default=None)
    for end_seq in [*_get_written_end_seqs(first_output), last_seq]:
        if watermark is None or end_seq > watermark:
            pending = log if watermark is None else log.filter(col("seq") > watermark)
            yield pending.filter(col("seq") <= end_seq), f"{_LABEL_PREFIX}{end_seq}"
            watermark = end_seq


def iter_unprocessed_loads(
    log: ParquetTable, outputs: Sequence[ParquetTable]
) -> Iterator[tuple[DataFrame, str]]:
    """Yield the rows and label of each load needed to bring a job up to date with a stored log.

    The job writes each output table under the label of the last load it read from the log. A load
    written to only some of the tables is retried with the same rows before any new load.
    """
    load_numbers = log.numbers()
    labels = {number: label for label, number in load_numbers.items()}
    watermarks = [_reached(table, load_numbers) for table in outputs]
    for after, through in pairwise(sorted({*watermarks, max(labels, default=0)})):
        yield log.read_range(after, through), labels[through]


def _reached(table: ParquetTable, load_numbers: dict[str, int]) -> int:
    for label in reversed(table.labels()):
        if label in load_numbers:
            return load_numbers[label]
        if label.startswith(BATCH_LABEL):
            raise LookupError(
                f"{table.spec.name} ends with {label}, which the log does not have"
            )
    return 0


def _get_written_end_seqs(table: ParquetTable) -> list[int]:
    labels = (label for label in table.labels() if label.startswith(_LABEL_PREFIX))
    return [int(label.removeprefix(_LABEL_PREFIX)) for label in labels]
