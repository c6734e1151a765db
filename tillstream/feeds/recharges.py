"""Recharge feed parsing. Several services send JSON messages; only notifications are orders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, length, substring, when

from tillstream.feeds.provinces import Provinces
from tillstream.feeds.rejects import fail_on_rejects
from tillstream.functions.amounts import MONEY_TYPE, is_nonzero, to_money
from tillstream.functions.times import compact_millis, day_key, hour_key, millis_between
from tillstream.operators.json import may_contain_string, with_json_fields
from tillstream.operators.projection import with_column_once
from tillstream.sources.tables import POSITION_KEYS, read_feed

# Service names, success code and JSON keys as the producers send them, including misspellings.
NOTIFICATION_SERVICE = "reChargeNotifyReq"
SUBMISSION_SERVICE = "reChargeSubmitReq"
ACCEPTED_RESULT = "0000"
JSON_KEYS = {
    "service_name": "serviceName",
    "result_code": "bussinessRst",
    "fee_text": "chargefee",
    "province_code": "provinceCode",
    "request_id": "requestId",
    "notify_time": "receiveNotifyTime",
}


def _parse_status() -> Column:
    return (
        when(~col("is_object"), "bad_json")
        .when(isnull("service_name"), "missing_service")
        .when(col("service_name") != NOTIFICATION_SERVICE, "other_service")
        .when(isnull("result_code"), "missing_result")
        .when((col("result_code") == ACCEPTED_RESULT) & isnull("fee"), "bad_fee")
        .when(isnull("request_id") | (length("request_id") < 10), "bad_request_id")
        .otherwise("order")
    )


def parse_recharges(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Parse each message's ``payload`` into typed fields, a ``status`` and derived metrics.

    ``status`` is ``order``, ``other_service`` or the ``reject_reason``. In ``strict`` mode, a
    rejected record fails the job. ``day`` and ``hour`` come from the request ID prefix. ``amount``
    is the fee for accepted orders and 0 otherwise. ``success`` is 1 for accepted orders with a
    nonzero fee, including negative and sub-cent fees.
    """
    is_accepted = col("result_code") == ACCEPTED_RESULT
    is_malformed = ~col("status").isin("order", "other_service")
    extracted_df = with_json_fields(messages, "payload", JSON_KEYS)
    parsed_df = (
        with_column_once(extracted_df, "fee", to_money(col("fee_text")))
        .withColumn("status", _parse_status())
        .withColumns(
            {
                "reject_reason": when(is_malformed, col("status")),
                "day": day_key("request_id"),
                "hour": hour_key("request_id"),
                "amount": when(is_accepted, col("fee")).otherwise(0).cast(MONEY_TYPE),
                "success": when(is_accepted & is_nonzero(col("fee_text")), 1).otherwise(
                    0
                ),
            }
        )
        .drop("is_object", "fee_text")
    )
    return fail_on_rejects(parsed_df) if strict else parsed_df


def parse_orders_and_rejects(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the messages and filter out those from other services."""
    return parse_recharges(messages, strict).filter(col("status") != "other_service")


def recharge_orders(messages: DataFrame) -> DataFrame:
    """Return valid orders, including duplicates.

    A prefilter avoids parsing most messages from other services.
    """
    candidates = messages.filter(
        may_contain_string(col("payload"), NOTIFICATION_SERVICE)
    )
    return parse_recharges(candidates).filter(col("status") == "order")


def with_latency(orders: DataFrame) -> DataFrame:
    """Add ``latency_ms`` from request to notification, or null if either timestamp is invalid."""
    request_time = compact_millis(substring("request_id", 1, 17))
    notify_time = compact_millis(col("notify_time"))
    return with_column_once(
        orders, "latency_ms", millis_between(request_time, notify_time)
    )


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid orders from the stored recharge messages."""
    return recharge_orders(read_feed(spark, data_dir, "recharge"))


def read_named_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored orders, enriched with the ``province`` name."""
    return Provinces.from_table(spark, data_dir).name(read_orders(spark, data_dir))


def parse_recharge(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return all recharge messages as typed fields, with a status that identifies valid orders."""
    return parse_recharges(read_feed(spark, data_dir, "recharge"), strict).select(
        *POSITION_KEYS,
        "service_name",
        "result_code",
        "fee",
        "province_code",
        "request_id",
        "notify_time",
        "status",
    )


def recharge_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's latency in milliseconds. Clock skew can produce negative values."""
    return with_latency(read_orders(spark, data_dir)).select(
        *POSITION_KEYS, "request_id", "latency_ms"
    )
