"""Exports from the warehouse to reporting tables."""

from collections.abc import Mapping
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tillstream.session import new_scratch_path
from tillstream.sinks.folders import BatchFolder
from tillstream.sinks.protocols import BatchSink
from tillstream.sources.catalog import NamedQueries
from tillstream.sources.tables import read_table


def export_query(
    spark: SparkSession,
    name: str,
    target: BatchSink,
    settings_file: str | None = None,
    parameters: Mapping[str, object] | None = None,
) -> None:
    """Run a named query and append its result to ``target``, creating the target if needed.

    Exports are append-only, so rerunning one produces duplicate rows. Queries are loaded from
    ``settings_file``, which defaults to the bundled ``warehouse_queries.toml``.
    """
    if settings_file is None:
        bundled_file = resources.files(__package__).joinpath("warehouse_queries.toml")
        queries = NamedQueries(bundled_file.read_text(encoding="utf-8"))
    else:
        queries = NamedQueries.from_file(settings_file)
    target.append(queries.run(spark, name, parameters))


def _export_activity(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *runs: Mapping,
    settings_file: str | None = None
) -> DataFrame:
    """Register the activity log as a temporary view and run one export per parameter set."""
    target = BatchFolder(spark, new_scratch_path(spark, "export"))
    read_table(spark, data_dir, "activity_log").createOrReplaceTempView("activity_log")
    try:
        for parameters in runs or [{}]:
            export_query(spark, name, target, settings_file, parameters)
    finally:
        spark.catalog.dropTempView("activity_log")
    return target.read().drop("batch_id")


def warehouse_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return page view, user and page counts per day and region."""
    return _export_activity(spark, data_dir, "views_by_region")


def warehouse_page_export(
    spark: SparkSession, data_dir: str, second_export_from: str = "2024-03-01"
) -> DataFrame:
    """Export views per day and page in two batches split by date, and return all rows."""
    first_run = {"before_day": second_export_from}
    second_run = {"from_day": second_export_from}
    return _export_activity(spark, data_dir, "views_by_page", first_run, second_run)


def catalog_named_query(
    spark: SparkSession,
    data_dir: str,
    name: str = "funnel_by_region",
    settings_file: str | None = None,
) -> DataFrame:
    """Export and return the result of a named activity log query (default: purchase funnel)."""
    return _export_activity(spark, data_dir, name, settings_file=settings_file)
