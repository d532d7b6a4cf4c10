"""Registry of built-in jobs and their reference SQL.

A job is a function that takes ``(spark, data_dir)``, reads tables from that folder and returns a
DataFrame. If a single DuckDB query can express the result, it is stored under the job's name in
the ``sql`` folder of the job's package, and the tests compare the job's output against it.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "sirenlake.plans",
    "sirenlake.reports",
    "sirenlake.streaming",
    "sirenlake.models",
)
_JOBS: dict[str, Job] = {}


def job(func: Job) -> Job:
    """Register a function as a job that the CLI can run by name."""
    _JOBS[func.__name__] = func
    return func


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for package in map(importlib.import_module, _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            importlib.import_module(module_info.name)
    return dict(sorted(_JOBS.items()))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs, such as ``staged`` and ``pulled``, to a query."""
    shared_ctes = (
        resources.files("sirenlake.plans") / "sql" / "shared_steps.sql"
    ).read_text("utf-8")
    return f"{shared_ctes}\nSELECT * FROM (\n{query})"


def get_reference_sql(func: Job) -> str | None:
    """Return a job's DuckDB reference query over the input tables, or None if it has none."""
    package = inspect.getmodule(func).__package__
    sql_file = resources.files(package) / "sql" / f"{func.__name__}.sql"
    return with_shared_ctes(sql_file.read_text("utf-8")) if sql_file.is_file() else None
