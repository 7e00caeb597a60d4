"""Registry of built-in jobs. Each takes a session and a data directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "mart",
    "quality",
    "prepare",
    "olap",
    "analytics",
    "matching",
    "learning",
    "streaming",
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every area's `jobs` module, keyed by name."""
    modules = [import_module(f"fornada.{area}.jobs") for area in AREAS]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
