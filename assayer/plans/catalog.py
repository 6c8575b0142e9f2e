"""Look up the predefined queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from assayer import plans

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each subpackage of `assayer.plans`, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module_info.ispkg:
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if inspect.isfunction(member) and member.__module__ == module_info.name:
                    queries[name] = member
    return {name: query for name, query in queries.items() if not name.startswith("_")}
