"""Incremental upserts of the latest outcome for each recharge request."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tillstream.feeds.recharges import read_orders
from tillstream.functions.times import parse_compact_date, day_key, timestamp_literal
from tillstream.session import cached, new_scratch_path
from tillstream.sinks.folders import DayFolder
from tillstream.sources.tables import POSITION_KEYS

# Columns retained from each request's latest order. The leading columns form the ordering key.
_LATEST_COLUMNS = [
    "last_arrived_at",
    *POSITION_KEYS,
    "result_code",
    "amount",
    "success",
]


def _with_request_date(outcomes: DataFrame) -> DataFrame:
    return outcomes.withColumn(
        "request_date", parse_compact_date(day_key("request_id"))
    )


def _deduplicate_by_request(outcomes: DataFrame) -> DataFrame:
    merged = outcomes.groupBy("request_id").agg(
        F.min("first_arrived_at").alias("first_arrived_at"),
        F.max(struct(*_LATEST_COLUMNS)).alias("latest"),
    )
    return _with_request_date(
        merged.select("request_id", "first_arrived_at", "latest.*")
    )


class OutcomeTable:
    """One row per request, partitioned by the date in the request ID.

    Merges use only min and max aggregates, so loads are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = DayFolder(spark, path, "request_date")

    def merge(self, orders: DataFrame) -> None:
        """Upsert orders by request ID, rewriting only the affected date partitions."""
        arrivals = {
            name: col("arrived_at") for name in ("first_arrived_at", "last_arrived_at")
        }
        updates = orders.withColumns(arrivals).select(
            "request_id", "first_arrived_at", *_LATEST_COLUMNS
        )
        if not self._table.exists():
            self._table.replace_days(_deduplicate_by_request(updates))
            return
        with cached(updates):
            existing = self._table.read(days_of=_with_request_date(updates)).drop(
                "request_date"
            )
            self._table.replace_days(
                _deduplicate_by_request(updates.unionByName(existing))
            )

    def read(self) -> DataFrame:
        return self._table.read().select(
            "request_id",
            "result_code",
            "amount",
            "success",
            "first_arrived_at",
            "last_arrived_at",
        )


def recharge_order_upsert(
    spark: SparkSession, data_dir: str, second_load_from: str = "2024-03-01"
) -> DataFrame:
    """Upsert orders in two loads split by arrival time and return each request's latest outcome."""
    table = OutcomeTable(spark, new_scratch_path(spark, "recharge-outcomes"))
    orders = read_orders(spark, data_dir)
    is_first_load = col("arrived_at") < timestamp_literal(second_load_from)
    table.merge(orders.filter(is_first_load))
    table.merge(orders.filter(~is_first_load))
    return table.read()
