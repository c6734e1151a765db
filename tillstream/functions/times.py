"""Date and time keys, parsing and validation.

Payload timestamps have no time zone, so this module uses ``date`` and ``timestamp_ntz``. Results
are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    date_add,
    expr,
    lit,
    make_date,
    regexp_extract,
    substring,
    when,
)

from tillstream.functions.amounts import floor_div

# Fields of yyyyMMddHHmmssSSS as (start position, width, preceding ISO separator).
_COMPACT_FIELDS = (
    (1, 4, ""),
    (5, 2, "-"),
    (7, 2, "-"),
    (9, 2, " "),
    (11, 2, ":"),
    (13, 2, ":"),
    (15, 3, "."),
)


def day_key(text: Column | str) -> Column:
    """Extract the ``yyyyMMdd`` prefix of a request ID or order time, without validation."""
    return substring(text, 1, 8)


def hour_key(text: Column | str) -> Column:
    """Extract the ``yyyyMMddHH`` prefix of a request ID or order time, without validation."""
    return substring(text, 1, 10)


def iso_day_key(text: Column | str) -> Column:
    """Extract the ``yyyy-MM-dd`` prefix of a top-up date, without validation."""
    return substring(text, 1, 10)


def iso_month_key(text: Column | str) -> Column:
    """Extract the ``yyyy-MM`` prefix of a top-up date, without validation."""
    return substring(text, 1, 7)


def _parse_validated(
    text: Column, pattern: str, iso_text: Column, data_type: str
) -> Column:
    return when(text.rlike(rf"^(?!0000){pattern}\z"), iso_text.try_cast(data_type))


def _parse_compact(text: Column, num_digits: int, data_type: str) -> Column:
    parts = []
    for start, width, separator in _COMPACT_FIELDS:
        if start <= num_digits:
            parts += [lit(separator), substring(text, start, width)]
    return _parse_validated(text, rf"\d{{{num_digits}}}", concat(*parts), data_type)


def parse_compact_date(text: Column) -> Column:
    """Strictly parse ``yyyyMMdd`` as a date; return null if invalid."""
    return _parse_compact(text, 8, "date")


def parse_compact_hour(text: Column) -> Column:
    """Strictly parse ``yyyyMMddHH`` as the start of the hour; return null if invalid."""
    return _parse_compact(text, 10, "timestamp_ntz")


def compact_time(text: Column) -> Column:
    """Strictly parse ``yyyyMMddHHmmss`` as a timestamp; return null if invalid."""
    return _parse_compact(text, 14, "timestamp_ntz")


def compact_millis(text: Column) -> Column:
    """Strictly parse ``yyyyMMddHHmmssSSS`` as a timestamp; return null if invalid."""
    return _parse_compact(text, 17, "timestamp_ntz")


def iso_month(text: Column) -> Column:
    """Strictly parse ``yyyy-MM`` as the first day of the month; return null if invalid."""
    return _parse_validated(text, r"\d{4}-\d\d", text, "date")


def parse_iso_date(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd`` as a date; return null if invalid."""
    return _parse_validated(text, r"\d{4}-\d\d-\d\d", text, "date")


def iso_time(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` as a timestamp; return null if invalid."""
    return _parse_validated(
        text, r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text, "timestamp_ntz"
    )


def lenient_date(text: Column) -> Column:
    """Parse a year-month-day prefix with optional zero padding, rolling over out-of-range fields.

    ``2019-8-5 10:00`` is 5 August, ``2019-02-30`` is 2 March and ``2019-13-01`` is in 2020. Years
    outside 1600 to 9000 are treated as clock errors and return null.
    """
    pattern = r"^(\d{4})-(\d{1,2})-(\d{1,2})(?!\d)"
    year, month, day = (
        regexp_extract(text, pattern, n).try_cast("int") for n in (1, 2, 3)
    )
    year_start = make_date(when(year.between(1600, 9000), year), lit(1), lit(1))
    return date_add(add_months(year_start, month - 1), day - 1)


def timestamp_literal(text: str | None) -> Column:
    """Create a timestamp literal from an ISO string such as ``2024-03-01``."""
    return lit(text).cast("timestamp_ntz")


def interval_seconds(seconds: int) -> Column:
    """Create an interval literal of the given number of seconds."""
    return expr(f"INTERVAL {seconds:d} SECONDS")


def ordinal_seconds(timestamp: Column) -> Column:
    """Return the number of whole seconds from 0001-01-01 to ``timestamp``."""
    return (timestamp - timestamp_literal("0001-01-01")).cast("long")


def time_bucket_index(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the sequential index of the fixed-width time bucket containing ``timestamp``."""
    return floor_div(ordinal_seconds(timestamp), bucket_seconds)


def month_number(date: Column) -> Column:
    """Return a month index in which consecutive calendar months differ by one."""
    return F.year(date) * 12 + F.month(date)


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return ((end - start).cast("decimal(15,3)") * 1000).cast("long")
