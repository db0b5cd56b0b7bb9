"""Job catalog, discovered from function signatures so that it always stays in sync with the code."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from typing import get_type_hints

from pyspark.sql import DataFrame

import rowfold.jobs


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find this package's public functions that require only ``(spark, data_dir)`` and return a DataFrame."""
    jobs = {}
    for module_info in pkgutil.iter_modules(rowfold.jobs.__path__, "rowfold.jobs."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            if (
                function.__module__ == module_info.name
                and not name.startswith("_")
                and _is_job(function)
            ):
                jobs[name] = function
    return jobs


def get_reference_sql(job: Callable[..., DataFrame]) -> str | None:
    """Return the reference SQL for a job run with its default arguments, or None if it has none."""
    return getattr(inspect.getmodule(job), f"{job.__name__.upper()}_SQL", None)


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required_params = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return (
        required_params == ["spark", "data_dir"]
        and get_type_hints(function)["return"] is DataFrame
    )
