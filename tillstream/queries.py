"""Discovery of built-in queries: public functions taking ``(spark, data_dir)``, except readers."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("feeds", "plans", "jobs", "streaming", "models")


def _is_query(name: str, func: Callable) -> bool:
    has_query_signature = list(inspect.signature(func).parameters)[:2] == [
        "spark",
        "data_dir",
    ]
    return has_query_signature and not name.startswith(("_", "read_"))


def find_queries() -> dict[str, Query]:
    queries = {}
    for package_name in _PACKAGES:
        package = importlib.import_module(f"{__package__}.{package_name}")
        for module in pkgutil.iter_modules(
            package.__path__, prefix=f"{package.__name__}."
        ):
            members = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            queries.update(member for member in members if _is_query(*member))
    return queries
