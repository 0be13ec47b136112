"""Registry of built-in jobs. A job takes a SparkSession and a folder of tables, and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PACKAGES = (
    "operators",
    "sources",
    "warehouse",
    "plans",
    "streaming",
    "quality",
    "maintenance",
    "reports",
    "models",
)


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def discover_jobs() -> dict[str, Job]:
    modules = (import_module(f"starloom.{package}.jobs") for package in _PACKAGES)
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }
