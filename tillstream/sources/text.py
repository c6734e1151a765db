"""Batch and streaming readers for lines of UTF-8 text."""

import logging
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct

from tillstream.operators.running import with_running
from tillstream.session import materialize

log = logging.getLogger(__name__)


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read text files as rows of ``file_name`` and ``line``, in no particular order."""
    return spark.read.text(paths).select(
        "_metadata.file_name", col("value").alias("line")
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` with a 1-based ``line_no`` in file order, regardless of input splits.

    For a directory, numbering continues across files in file name order.
    """
    lines = spark.read.text(path).select(
        col("value").alias("line"),
        struct("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
    )
    numbered = with_running(
        materialize(lines), [], ["place"], col("split"), {"line_no": (F.sum, lit(1))}
    )
    return numbered.select("line_no", "line")


def stream_lines(
    spark: SparkSession, source: str, max_files: int | None = None
) -> DataFrame:
    """Stream ``line`` rows from ``socket://host:port`` or a directory of incoming text files.

    ``max_files`` limits the files per trigger. Sockets cannot replay, so lines are lost on restart.
    """
    url = urlsplit(source)
    reader = spark.readStream
    if url.scheme == "socket":
        lines = reader.format("socket").options(host=url.hostname, port=url.port).load()
    else:
        options = {"maxFilesPerTrigger": max_files} if max_files else {}
        lines = reader.options(**options).text(source)
    return lines.select(col("value").alias("line"))


def report_skipped(skipped: DataFrame, file_type: str) -> None:
    """Log the count and line number range of invalid lines skipped in a lookup file."""
    count, first, last = skipped.agg(
        F.count("*"), F.min("line_no"), F.max("line_no")
    ).first()
    if count:
        log.warning(
            "%s: skipped %d invalid line(s) in lines %d-%d",
            file_type,
            count,
            first,
            last,
        )
