"""Named query discovery for the CLI."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from terracut import plans

NamedQuery = Callable[..., DataFrame]


def discover_queries() -> dict[str, NamedQuery]:
    """Return this package's functions whose first two parameters are ``(spark, data_dir)``, keyed by name."""
    modules = (
        import_module(module_info.name)
        for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
