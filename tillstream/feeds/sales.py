"""Shop order feed parsing. Each valid ``time ip category product amount`` line is a sale."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnotnull, isnull, split, when

from tillstream.feeds.ip_ranges import IpRanges
from tillstream.feeds.rejects import accepted, fail_on_rejects
from tillstream.functions.amounts import to_whole_number
from tillstream.functions.times import compact_time
from tillstream.operators.projection import with_column_once
from tillstream.sources.tables import POSITION_KEYS, read_feed

TEXT_FIELDS = ("order_time", "ip", "category", "product")


def parse_sales(
    rows: DataFrame, strict: bool = False, text: str = "payload"
) -> DataFrame:
    """Parse the ``text`` column into five fields, setting ``reject_reason`` on malformed rows.

    The text is split on each space, so empty fields are preserved. Fields after the fifth are
    ignored. Only the amount is validated. In ``strict`` mode, a rejected record fails the job.
    """
    amount_text = get("_fields", len(TEXT_FIELDS))
    reason = when(amount_text.isNull(), "too_few_fields").when(
        isnull("amount"), "bad_amount"
    )
    fields = {name: get("_fields", index) for index, name in enumerate(TEXT_FIELDS)}
    split_df = with_column_once(rows, "_fields", split(text, " ", len(TEXT_FIELDS) + 2))
    parsed_df = (
        with_column_once(split_df, "amount", to_whole_number(amount_text))
        .withColumns({**fields, "reject_reason": reason})
        .drop("_fields")
    )
    return fail_on_rejects(parsed_df) if strict else parsed_df


def valid_sales(messages: DataFrame) -> DataFrame:
    """Return valid sales, including duplicates and refunds."""
    return accepted(parse_sales(messages))


def timestamped_sales(messages: DataFrame) -> DataFrame:
    """Return sales with a valid order timestamp, parsed into ``sold_at``."""
    sales = with_column_once(
        valid_sales(messages), "sold_at", compact_time(col("order_time"))
    )
    return sales.filter(isnotnull("sold_at"))


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid sales from the stored order messages."""
    return valid_sales(read_feed(spark, data_dir, "order"))


def read_geolocated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored sales, enriched with the ``province`` of the buyer's IP address."""
    return IpRanges.from_table(spark, data_dir).locate(read_sales(spark, data_dir))


def parse_order_log(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return each order message's five typed fields, or its reject reason."""
    fields = [
        when(isnull("reject_reason"), col(name)).alias(name) for name in TEXT_FIELDS
    ]
    parsed_df = parse_sales(read_feed(spark, data_dir, "order"), strict)
    return parsed_df.select(*POSITION_KEYS, *fields, "amount", "reject_reason")


def join_ip_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with the buyer's numeric IP address and province."""
    geolocated_df = read_geolocated_sales(spark, data_dir)
    return geolocated_df.select(*POSITION_KEYS, "ip", "ip_num", "province", "amount")
