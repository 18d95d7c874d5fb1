"""Discovery of the ready-to-run queries by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from lendlake import queries


@cache
def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's functions whose first parameters are ``spark, folder``, by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = list(inspect.signature(function).parameters)
            if function.__module__ == module_info.name and parameters[:2] == [
                "spark",
                "folder",
            ]:
                queries_by_name[name] = function
    return queries_by_name
