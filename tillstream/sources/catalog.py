"""Named SQL queries against the session catalog (Hive metastore or temporary views)."""

import tomllib
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


class NamedQueries:
    """Queries defined in a TOML config, one section each with ``sql`` and default ``parameters``."""

    def __init__(self, config_text: str):
        self._queries = tomllib.loads(config_text)

    @classmethod
    def from_file(cls, path: str | Path) -> "NamedQueries":
        return cls(Path(path).read_text(encoding="utf-8"))

    def run(
        self,
        spark: SparkSession,
        name: str,
        parameters: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Run the named query. Parameters are bound by Spark, never interpolated into the SQL."""
        if name not in self._queries:
            available_names = ", ".join(sorted(self._queries))
            raise KeyError(f"no query named {name!r}; there are: {available_names}")
        query = self._queries[name]
        return spark.sql(
            query["sql"], args={**query.get("parameters", {}), **(parameters or {})}
        )
