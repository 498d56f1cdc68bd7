"""Storage for the four result tables and the jobs' log and quarantine tables."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from plaudit import schemas
from plaudit.folders import Folder
from plaudit.plans.shapes import run_concurrently
from plaudit.plans.shared_storage import create_scratch_folder
from plaudit.sources.database import Database
from plaudit.sources.tables import ParquetTable, TableSpec

# Store each review's message offset so that replaying an older message cannot overwrite it.
REVIEWS = TableSpec(
    "reviews",
    schemas.REVIEWS,
    key="review_id",
    hidden=(StructField("msg_offset", schemas.LONG),),
)
REVIEW_ANALYSIS = TableSpec("review_analysis", schemas.REVIEW_ANALYSIS, key="review_id")
PRODUCT_RANKING = TableSpec(
    "product_ranking", schemas.PRODUCT_RANKING, dated_by="reviewed_at"
)
PRODUCT_ALERTS = TableSpec(
    "product_alerts",
    schemas.PRODUCT_ALERTS,
    key="product",
    insert_only=("first_detected",),
)
RESULT_TABLES = (REVIEWS, REVIEW_ANALYSIS, PRODUCT_RANKING, PRODUCT_ALERTS)

_BEGUN = "loads/begun"
_FINISHED = "loads/finished"
_MAX_LOAD_MARKERS = 4


class Store:
    """A collection of tables under one root folder.

    Without a ``folder``, the tables are temporary and last only as long as the Spark application.
    If ``database`` is given, the result tables are mirrored to it for SQL dashboards.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        database: Database | None = None,
    ) -> None:
        self.spark = spark
        self.folder = str(folder or create_scratch_folder(spark).path).rstrip("/")
        self.database = database
        self._resets = Folder(spark, f"{self.folder}/resets")
        self._tables: dict[tuple[str, str], ParquetTable] = {}
        self._mirrored: dict[ParquetTable, str] = {}
        self._marked: deque[str] = deque()

    def __getitem__(self, spec: TableSpec) -> ParquetTable:
        base_path = self.home
        if (base_path, spec.name) not in self._tables:
            self._tables[base_path, spec.name] = ParquetTable(
                self.spark, base_path, spec
            )
        return self._tables[base_path, spec.name]

    @property
    def home(self) -> str:
        """The tables' base path: the latest reset's subfolder, or the root if never reset."""
        resets = self._resets.names()
        return self._resets.child(resets[-1]) if resets else self.folder

    def checkpoint_of(self, job: str) -> str:
        return f"{self.home}/checkpoints/{job}"

    def set_up(self, reset: bool = False) -> None:
        """Create any missing result tables, starting from an empty store if ``reset`` is set.

        A reset switches to a new subfolder, which resets all tables, running totals, baselines and
        stream offsets at once. No files are deleted.
        """
        if reset:
            self._resets.mark(
                f"{max(map(int, self._resets.names()), default=0) + 1:06d}"
            )
        run_concurrently(self.spark, [self[spec].create for spec in RESULT_TABLES])
        if self.database is not None:
            for spec in RESULT_TABLES:
                self.database.create(spec)
                if reset:
                    self.database.truncate(spec)

    @contextmanager
    def loading(self, label: str) -> Iterator[None]:
        """Hide a multi-table load from ``results`` until all of its tables are written."""
        begun, finished = self._markers()
        begun.mark(label)
        yield
        finished.mark(label)
        if label not in self._marked:
            self._marked.append(label)
        if len(self._marked) > _MAX_LOAD_MARKERS and begun.remove_own(
            oldest := self._marked.popleft()
        ):
            finished.remove_own(oldest)

    def results(self, specs: Sequence[TableSpec] = RESULT_TABLES) -> list[DataFrame]:
        """Read a consistent snapshot of the tables, even while another process is writing."""
        return [
            self[spec].read_as_of(labels)
            for spec, labels in zip(specs, self.settled(specs))
        ]

    def settled(self, specs: Sequence[TableSpec]) -> list[set[str]]:
        """Return each table's load labels up to, but excluding, the load in progress."""
        begun, finished = self._markers()
        # Order matters: a load that finishes between two listings must still count as unfinished.
        finished_labels = set(finished.names())
        table_labels = [self[spec].labels() for spec in specs]
        begun_labels = set(begun.names())
        return [
            _get_visible_labels(labels, begun_labels, finished_labels)
            for labels in table_labels
        ]

    def require(self, specs: Sequence[TableSpec] = RESULT_TABLES) -> Store:
        """Validate that the given tables exist and return this store."""
        if missing := [spec.name for spec in specs if not self[spec].exists()]:
            raise FileNotFoundError(f"{self.folder} has no table {', '.join(missing)}")
        return self

    def mirror(self, *specs: TableSpec) -> None:
        """Upsert the latest load of each given table into the database, if one is configured.

        Copying only the latest load prevents a rerun of an older one from overwriting newer data.
        """
        for table in (self[spec] for spec in specs if self.database is not None):
            if (label := table.last_label()) != self._mirrored.get(table):
                self.database.upsert(table.spec, table.read_load(label))
                self._mirrored[table] = label

    def _markers(self) -> list[Folder]:
        return [
            Folder(self.spark, f"{self.home}/{stage}") for stage in (_BEGUN, _FINISHED)
        ]


def _get_visible_labels(
    labels: list[str], begun: set[str], finished: set[str]
) -> set[str]:
    """Return the labels of the loads that are visible to readers.

    An abandoned load stops blocking visibility once a later load has finished.
    """
    cutoff = max(
        (i + 1 for i, label in enumerate(labels) if label in finished), default=0
    )
    return {
        *labels[:cutoff],
        *takewhile(lambda label: label not in begun, labels[cutoff:]),
    }
