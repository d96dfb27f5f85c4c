"""Job discovery."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from keyturn import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all ``job(spark, data_dir, ...)`` functions in ``plans`` and ``streaming``, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in iter_modules(package.__path__, f"{package.__name__}."):
            for name, func in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                parameters = list(inspect.signature(func).parameters)
                if func.__module__ == module.name and parameters[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = func
    return dict(sorted(jobs.items()))
