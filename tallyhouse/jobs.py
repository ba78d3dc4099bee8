"""Job discovery for the CLI and for schedulers that run jobs by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

_JOB_PACKAGES = (
    "analysis",
    "assistant",
    "bronze",
    "gold",
    "models",
    "plans",
    "quality",
    "reports",
    "silver",
    "streaming",
)


def _is_job(member: object) -> bool:
    return inspect.isfunction(member) and list(inspect.signature(member).parameters)[
        :2
    ] == ["spark", "source_dir"]


@cache
def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all functions in the job packages whose first parameters are `(spark, source_dir)`, keyed by name."""
    packages = [importlib.import_module(f"tallyhouse.{name}") for name in _JOB_PACKAGES]
    module_names = [
        module.name
        for pkg in packages
        for module in pkgutil.iter_modules(pkg.__path__, f"{pkg.__name__}.")
    ]
    members = (
        member
        for name in module_names
        for member in vars(importlib.import_module(name)).values()
    )
    return {member.__name__: member for member in members if _is_job(member)}
