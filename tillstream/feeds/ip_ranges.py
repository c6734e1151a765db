"""IP geolocation lookup, parsed from ``|``-delimited lines that map IP ranges to provinces."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, split, when

from tillstream.functions.addresses import MAX_ADDRESS, ip_to_long
from tillstream.operators.intervals import RangeIndex, make_disjoint, with_overlap_flag
from tillstream.operators.projection import with_column_once
from tillstream.session import materialize
from tillstream.sources.tables import read_table
from tillstream.sources.text import read_numbered_lines, report_skipped

# Fallback label for invalid or unmatched IP addresses (Chinese for "lookup failed").
UNKNOWN_LOCATION = "查找失败"

# Zero-based indexes of the fields read from each line.
_FIRST_ADDRESS, _LAST_ADDRESS, _PROVINCE = 2, 3, 6


def _parse_bound(field_index: int) -> Column:
    text = get("fields", field_index)
    return when(text.rlike(r"^\d++\z"), text.try_cast("long"))


def _parse_range_lines(lines: DataFrame) -> DataFrame:
    ranges = with_column_once(lines, "fields", split("line", r"\|")).withColumns(
        {
            "low": _parse_bound(_FIRST_ADDRESS),
            "high": _parse_bound(_LAST_ADDRESS),
            "province": get("fields", _PROVINCE),
        }
    )
    is_valid = col("high").between(col("low"), MAX_ADDRESS) & (col("province") != "")
    return ranges.withColumn("is_valid", coalesce(is_valid, lit(False)))


def skipped_range_lines(lines: DataFrame) -> DataFrame:
    return _parse_range_lines(lines).filter("NOT is_valid").select("line_no", "line")


def load_ranges(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Load ``line_no``, ``low``, ``high`` and ``province`` from each valid numbered line.

    A line is valid if it has a province and its bounds are unsigned 32-bit integers with
    ``low <= high``. In ``strict`` mode, overlapping ranges raise ``ValueError``.
    """
    valid_df = _parse_range_lines(lines).filter("is_valid")
    ranges = materialize(valid_df.select("line_no", "low", "high", "province"))
    if strict:
        overlapping_df = with_overlap_flag(ranges).filter("has_overlap")
        count, first_line_no = overlapping_df.agg(
            F.count("*"), F.min("line_no")
        ).first()
        if count:
            raise ValueError(
                f"{count} address ranges overlap, the first on line {first_line_no}"
            )
    return ranges


class IpRanges:
    """IP-to-province lookup, loaded once. Where ranges overlap, the first line takes precedence."""

    def __init__(
        self, lines: DataFrame, strict: bool = False, unknown: str = UNKNOWN_LOCATION
    ):
        disjoint_ranges = make_disjoint(load_ranges(lines, strict), priority="line_no")
        self._index = RangeIndex(disjoint_ranges.drop("line_no"))
        self._unknown = unknown

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, strict: bool = False
    ) -> "IpRanges":
        """Load the lookup from a UTF-8 text file, logging and skipping invalid lines."""
        lines = read_numbered_lines(spark, path)
        report_skipped(skipped_range_lines(lines), path)
        return cls(lines, strict)

    @classmethod
    def from_table(cls, spark: SparkSession, data_dir: str) -> "IpRanges":
        return cls(read_table(spark, data_dir, "ip_range_lines"))

    def locate(self, df: DataFrame) -> DataFrame:
        """Add ``ip_num`` and ``province`` for each row's ``ip``, preserving the row count."""
        ip_num_df = df.withColumn("ip_num", ip_to_long(col("ip")))
        geolocated_df = self._index.look_up(ip_num_df, "ip_num").drop("low", "high")
        return geolocated_df.withColumn(
            "province", coalesce("province", lit(self._unknown))
        )


def scan_ip_ranges(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the valid IP ranges with an overlap flag. Skipped lines are logged."""
    lines = read_table(spark, data_dir, "ip_range_lines")
    report_skipped(skipped_range_lines(lines), "address dictionary")
    flagged_df = with_overlap_flag(load_ranges(lines, strict))
    return flagged_df.withColumnsRenamed({"low": "ip_start", "high": "ip_end"})
