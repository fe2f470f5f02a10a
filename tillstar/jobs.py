"""Registry of jobs that can be run by name.

A job is a public function that requires only ``spark`` and ``folder`` and returns a DataFrame.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

JOB_PACKAGES = ("sources", "plans", "quality", "reports", "models", "streaming")


def _is_job(name: str, function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        p.name for p in signature.parameters.values() if p.default is p.empty
    ]
    returns_dataframe = signature.return_annotation is DataFrame
    return (
        not name.startswith("_")
        and required_params == ["spark", "folder"]
        and returns_dataframe
    )


@cache
def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover all jobs and return them keyed by name, in package order."""
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"tillstar.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module_info.name and _is_job(name, function):
                    jobs[name] = function
    return jobs
