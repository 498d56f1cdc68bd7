from __future__ import annotations

import inspect
import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from plaudit.drops.blocks import BLOCK_ROWS_CONF
from plaudit.folders import Folder
from plaudit.plans.shapes import SLICE_ROWS_CONF
from plaudit.session import build_session
from plaudit.sources.store import Store
from tests import awkward_archive
from tests.builders import session_conf, write_archive

_OUTCOME = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # The suite runs thousands of jobs too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[8]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to an archive of realistic sample data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small edge-case archive with skew, ties, nulls and malformed JSON."""
    return write_archive(
        tmp_path_factory.mktemp("awkward"), **awkward_archive.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def other(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a second edge-case archive using a different seed."""
    return write_archive(
        tmp_path_factory.mktemp("other"), **awkward_archive.generate_tables(seed=2)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Lower the skew thresholds so that a few hundred rows trigger hot-key splitting."""
    with session_conf(spark, {SLICE_ROWS_CONF: "120", BLOCK_ROWS_CONF: "170"}):
        yield


@pytest.fixture(scope="session")
def crash() -> Iterator[Callable]:
    """Inject and expect a crash in a table's n-th write, after the data but before ``_SUCCESS``."""
    original_write = Folder.write
    remaining_writes = {}

    def write_or_crash(folder, name, writer):
        path = f"{folder.child(name)}/"
        for root, table_name in list(remaining_writes):
            if path.startswith(root) and f"/{table_name}/" in path:
                remaining_writes[root, table_name] -= 1
                if remaining_writes[root, table_name] == 0:
                    success_marker_option = (
                        "mapreduce.fileoutputcommitter.marksuccessfuljobs"
                    )
                    writer.option(success_marker_option, False).save(path)
                    raise OSError("injected crash")
        original_write(folder, name, writer)

    @contextmanager
    def expect_crash(store, table_name, write_number):
        remaining_writes[store.folder, table_name] = write_number
        with pytest.raises(Exception, match="injected crash"):
            yield

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(Folder, "write", write_or_crash)
        yield expect_crash


@pytest.fixture
def side_by_side(request: pytest.FixtureRequest) -> Callable:
    """Run a check concurrently for all selected cases of a parametrized test.

    A single small Spark job leaves most cores idle, so the first case runs the check for every
    selected case in a thread pool. Each case then gets its own result or exception.
    """

    def run_check(check: Callable) -> object:
        if _OUTCOME not in request.node.stash:
            with ThreadPoolExecutor(6) as pool:
                for item in request.session.items:
                    if item.function is request.function:
                        item.stash[_OUTCOME] = pool.submit(
                            check, **item.callspec.params
                        )
        return request.node.stash[_OUTCOME].result()

    return run_check


@pytest.fixture(autouse=True)
def run_marked_tests_together(request: pytest.FixtureRequest) -> None:
    """On the first test marked ``together``, run all such tests in threads to keep cores busy."""
    if (
        not request.node.get_closest_marker("together")
        or _OUTCOME in request.node.stash
    ):
        return

    def resolve_argument(name: str, item: pytest.Function) -> object:
        if name == "tmp_path":
            return request.getfixturevalue("tmp_path_factory").mktemp("together")
        if name == "store":
            return Store(
                resolve_argument("spark", item),
                str(resolve_argument("tmp_path", item) / "store"),
            )
        params = item.callspec.params if hasattr(item, "callspec") else {}
        return params[name] if name in params else request.getfixturevalue(name)

    with ThreadPoolExecutor(6) as pool:
        for item in request.session.items:
            if item.get_closest_marker("together"):
                param_names = inspect.signature(item.function).parameters
                arguments = [resolve_argument(name, item) for name in param_names]
                item.stash[_OUTCOME] = pool.submit(item.function, *arguments)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Report the stashed outcome of a test marked ``together`` instead of running it again."""
    if not pyfuncitem.get_closest_marker("together"):
        return None
    pyfuncitem.stash[_OUTCOME].result()
    return True
