"""Job discovery and lookup by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from civicdesk import plans, streaming

# A job takes a SparkSession, a data directory and optional keyword arguments.
Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return the public functions defined in each package's ``jobs`` module, keyed by name."""
    jobs = {}
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    for package in [
        *(module.name for module in modules if module.ispkg),
        streaming.__name__,
    ]:
        jobs_module = import_module(f"{package}.jobs")
        for name, value in vars(jobs_module).items():
            is_local = (
                inspect.isfunction(value) and value.__module__ == jobs_module.__name__
            )
            if is_local and not name.startswith("_"):
                jobs[name] = value
    return jobs
