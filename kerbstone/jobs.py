"""Job discovery."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from kerbstone import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all public `(spark, source, ...) -> DataFrame` functions in `plans` and `streaming`, keyed by name."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_job_params = list(signature.parameters)[:2] == ["spark", "source"]
    return (
        has_job_params
        and signature.return_annotation is DataFrame
        and not function.__name__.startswith("_")
    )
