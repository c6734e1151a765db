"""Province lookup table, parsed from ``code name`` lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, max_by, split_part

from tillstream.operators.lookups import materialize_lookup
from tillstream.sources.tables import read_table
from tillstream.sources.text import read_numbered_lines, report_skipped

# Fallback label for codes missing from the lookup table (Chinese for "none").
UNKNOWN_PROVINCE = "无"


def _parse_province_lines(lines: DataFrame) -> DataFrame:
    code, name = (split_part("line", lit(" "), lit(position)) for position in (1, 2))
    is_valid = (code != "") & (name != "")
    return lines.withColumns(
        {"province_code": code, "province": name, "is_valid": is_valid}
    )


def load_province_names(lines: DataFrame) -> DataFrame:
    """Return the ``province`` from the last valid line for each ``province_code``.

    A line is valid if its first two space-delimited fields are non-empty. Extra fields are ignored.
    """
    valid_df = _parse_province_lines(lines).filter("is_valid")
    return valid_df.groupBy("province_code").agg(
        max_by("province", "line_no").alias("province")
    )


def skipped_province_lines(lines: DataFrame) -> DataFrame:
    return _parse_province_lines(lines).filter("NOT is_valid").select("line_no", "line")


class Provinces:
    """Province name lookup for enriching recharges, loaded once from numbered lines."""

    def __init__(self, lines: DataFrame, unknown: str = UNKNOWN_PROVINCE):
        self._names = materialize_lookup(load_province_names(lines))
        self._unknown = unknown

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> "Provinces":
        """Load the lookup from a UTF-8 text file, logging and skipping invalid lines."""
        lines = read_numbered_lines(spark, path)
        report_skipped(skipped_province_lines(lines), path)
        return cls(lines)

    @classmethod
    def from_table(cls, spark: SparkSession, data_dir: str) -> "Provinces":
        return cls(read_table(spark, data_dir, "province_lines"))

    def name(self, df: DataFrame) -> DataFrame:
        """Add ``province`` by joining on ``province_code``, preserving the row count."""
        joined_df = df.join(self._names, "province_code", "left")
        return joined_df.withColumn(
            "province", coalesce("province", lit(self._unknown))
        )


def scan_province_dict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the province lookup table with one name per code. Skipped lines are logged."""
    lines = read_table(spark, data_dir, "province_lines")
    report_skipped(skipped_province_lines(lines), "province dictionary")
    return load_province_names(lines)
