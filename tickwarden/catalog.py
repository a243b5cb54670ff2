"""Registry of runnable jobs, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from tickwarden import plans, streaming

Job = Callable[..., DataFrame]

_JOB_PARAMETERS = (["spark", "data_dir"], ["spark", "data_dir", "out_dir"])


@cache
def jobs() -> dict[str, Job]:
    """Discover all public functions in ``plans`` and ``streaming`` that have a job signature."""
    registry = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            members = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            for name, function in members:
                is_public_definition = (
                    function.__module__ == module.name and not name.startswith("_")
                )
                if (
                    is_public_definition
                    and _parameter_names(function) in _JOB_PARAMETERS
                ):
                    registry[name] = function
    return registry


def writes_output(job: Job) -> bool:
    """Return whether the job takes an ``out_dir``, meaning it writes tables or files."""
    return "out_dir" in _parameter_names(job)


def _parameter_names(function: Job) -> list[str]:
    return list(inspect.signature(function).parameters)
