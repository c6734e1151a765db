"""Top-up feed parsing. Each JSON message contains a phone number, an amount and a date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, length, when

from tillstream.feeds.rejects import accepted, fail_on_rejects
from tillstream.functions.amounts import to_money, whole_units
from tillstream.functions.times import iso_day_key, iso_month_key, lenient_date
from tillstream.operators.json import with_json_fields
from tillstream.operators.projection import with_column_once
from tillstream.sources.tables import POSITION_KEYS, read_feed

# Maps column names to the producers' JSON keys.
JSON_KEYS = {"phone": "phoneNum", "money_text": "money", "date_text": "date"}


def parse_topups(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Extract all parseable fields from ``payload``, setting ``reject_reason`` on malformed rows.

    ``amount`` has cent precision and ``whole_amount`` is truncated to whole units. ``day`` and
    ``month`` are unvalidated prefixes of ``date_text``. In ``strict`` mode, a rejected record fails
    the job.
    """
    reason = (
        when(~col("is_object"), "bad_json")
        .when(isnull("phone"), "missing_phone")
        .when(isnull("amount"), "bad_money")
        .when(isnull("date_text") | (length("date_text") < 10), "bad_date")
    )
    extracted_df = with_json_fields(messages, "payload", JSON_KEYS)
    parsed_df = (
        with_column_once(extracted_df, "amount", to_money(col("money_text")))
        .withColumns(
            {
                "whole_amount": whole_units(col("money_text")),
                "day": iso_day_key("date_text"),
                "month": iso_month_key("date_text"),
                "reject_reason": reason,
            }
        )
        .drop("is_object", "money_text")
    )
    return fail_on_rejects(parsed_df) if strict else parsed_df


def valid_topups(messages: DataFrame) -> DataFrame:
    """Return valid top-ups, including duplicates."""
    return accepted(parse_topups(messages))


def read_topups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid top-ups from the stored messages."""
    return valid_topups(read_feed(spark, data_dir, "topup"))


def parse_topup(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return each top-up message's phone, amount, day and month, or its reject reason."""
    fields = [
        when(isnull("reject_reason"), col(name)).alias(name)
        for name in ("phone", "amount", "day", "month")
    ]
    parsed_df = parse_topups(read_feed(spark, data_dir, "topup"), strict)
    return parsed_df.select(*POSITION_KEYS, *fields, "reject_reason")


def normalize_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-null top-up date string alongside its leniently parsed calendar date."""
    messages = read_feed(spark, data_dir, "topup")
    dates = with_json_fields(messages, "payload", {"date_text": JSON_KEYS["date_text"]})
    day = lenient_date(col("date_text")).cast("string")
    return dates.filter(isnotnull("date_text")).select(
        *POSITION_KEYS, "date_text", day.alias("day")
    )
