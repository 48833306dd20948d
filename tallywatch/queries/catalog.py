"""Discovery of the built-in queries."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallywatch import queries


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public functions that take ``(spark, data_dir, ...)``, keyed by name."""
    registry = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in vars(importlib.import_module(module.name)).items():
            if inspect.isfunction(function) and not name.startswith("_"):
                if list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    registry[name] = function
    return dict(sorted(registry.items()))
