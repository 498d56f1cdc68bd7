"""Built-in jobs that run on an archive folder, each callable as ``job(spark, folder)``.

Jobs that write tables accept an ``output`` folder. If it is omitted, the tables are kept only until
the application exits. The ``*_sql`` modules provide DuckDB SQL reference implementations, which
the tests compare with the Spark results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from plaudit.queries import (
    audits,
    consumer,
    datasets,
    drops,
    learning,
    rankings,
    reports,
    scoring,
    streams,
)

_MODULES = (
    consumer,
    streams,
    scoring,
    rankings,
    drops,
    reports,
    audits,
    datasets,
    learning,
)


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in jobs, keyed by name."""
    return {
        name: job
        for module in _MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
