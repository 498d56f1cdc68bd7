"""Directory operations using the Hadoop FileSystem API, supporting any path Spark can read."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import closing

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrameWriter, SparkSession

_MARK_SUCCESS_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Subdirectories created by this process. Only these and scratch directories are ever deleted.
_created_paths: set[str] = set()


class Folder:
    """A directory whose subdirectories are each written by one Spark job."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._hadoop_path = self._java("org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._file_system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def create(self) -> None:
        self._file_system.mkdirs(self._root)

    def holds(self, name: str) -> bool:
        return self._file_system.exists(self._entry(name))

    def write(self, name: str, writer: DataFrameWriter) -> None:
        """Write a new subdirectory, ending with the ``_SUCCESS`` marker that ``is_finished`` checks."""
        writer.mode("errorifexists").option(_MARK_SUCCESS_CONF, True).save(
            self.child(name)
        )
        _created_paths.add(self.child(name))

    def mark(self, name: str) -> None:
        """Create an empty marker subdirectory if it does not exist."""
        if not self.holds(name):
            self._file_system.mkdirs(self._entry(name))
            _created_paths.add(self.child(name))

    def remove_own(self, name: str) -> bool:
        """Delete a subdirectory and return True if this process created it; otherwise return False."""
        is_owned = self.child(name) in _created_paths
        if is_owned:
            self._file_system.delete(self._entry(name), True)
            _created_paths.discard(self.child(name))
        return is_owned

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_name = f"{name}.{uuid.uuid4().hex}"
        with closing(self._file_system.create(self._entry(temp_name))) as file:
            file.write(text.encode())
        self.rename(temp_name, name)

    def read_text(self, name: str) -> str:
        with closing(self._file_system.open(self._entry(name))) as file:
            return file.readAllBytes().decode()

    def is_finished(self, name: str) -> bool:
        return self.holds(f"{name}/_SUCCESS")

    def write_once(self, writer_factory: Callable[[], DataFrameWriter]) -> str:
        """Return the name of the single completed attempt, writing a new one if none exists."""
        attempts = self.names()
        completed_attempt = next(filter(self.is_finished, attempts), None)
        if completed_attempt is None:
            completed_attempt = f"attempt-{len(attempts) + 1}"
            self.write(completed_attempt, writer_factory())
        return completed_attempt

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._file_system.exists(self._root):
            return []
        statuses = self._file_system.listStatus(self._root)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetch one "{path,path}" string: a JVM call per entry is too slow for a long-running stream.
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        parent = self._file_system.makeQualified(self._root).toString()
        return sorted(name[:-1] for name in listing.split(f"{parent}/")[1:])

    def bytes_in(self, name: str) -> int:
        return self._file_system.getContentSummary(self._entry(name)).getLength()

    def version_of(self, name: str) -> tuple[str, int, int, int]:
        """Return an entry's fingerprint: path, modification time, file count and size in bytes."""
        status = self._file_system.getFileStatus(self._entry(name))
        summary = self._file_system.getContentSummary(self._entry(name))
        path = status.getPath().toString()
        modified_at = status.getModificationTime()
        return path, modified_at, summary.getFileCount(), summary.getLength()

    def rename(self, name: str, new_name: str) -> None:
        if not self._file_system.rename(self._entry(name), self._entry(new_name)):
            raise OSError(
                f"could not move {self.child(name)} to {self.child(new_name)}"
            )

    def _entry(self, name: str) -> JavaObject:
        return self._hadoop_path(self.child(name))

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self._spark._jvm, class_name)


class ScratchFolder(Folder):
    """A temporary directory with a random name.

    It is deleted when the application exits, unless ``remove`` is called first.
    """

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")
        self.create()
        self._file_system.deleteOnExit(self._root)

    def remove(self) -> None:
        self._file_system.delete(self._root, True)
        self._file_system.cancelDeleteOnExit(self._root)
        _created_paths.difference_update(
            [path for path in _created_paths.copy() if path.startswith(self.path)]
        )
