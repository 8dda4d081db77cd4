"""Entry points that expose every job and report as a function of `(spark, folder)`.

The folder contains the input tables and a warehouse export, each as `<table>.parquet`, and is treated as read-only.
A query that runs a job creates its own warehouse under `spark.checkpoint.dir` and returns the job's output.
Time-dependent queries take a `run_at` argument.

Where a result can be expressed in SQL, an equivalent DuckDB statement named `<QUERY>_SQL` is defined next to the query,
and the tests compare the two.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ != f"{__name__}.common"
        and not name.startswith("_")
    }
